-- needs: silver_tables state_core lapse_core
SELECT employee_id, qualification_id, location, is_regulated, days_to_expiry, prior_lapse_count, total_certs_held,
       training_backlog, schedule_pressure, proactive_renewal_behavior
FROM features WHERE as_of = DATE '2025-09-30'
