-- needs: silver_tables state_core lapse_core
SELECT employee_id, qualification_id, days_to_expiry, prior_lapse_count, total_certs_held, training_backlog,
       schedule_pressure, is_regulated, proactive_renewal_behavior
FROM imputed WHERE as_of = DATE '2025-09-30'
