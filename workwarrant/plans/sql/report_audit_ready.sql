-- needs: silver_tables state_core roster_core
SELECT location, employee_id, qualification_id, issued_on, qualification_state
FROM roster WHERE is_regulated AND qualification_state NOT IN ('CURRENT', 'EXPIRING')
