-- needs: silver_tables state_core clearance_core
SELECT employee_id, employee_name, location, clearance, reason
FROM clearance_reasons WHERE qualification_name ILIKE '%confined%'
