-- needs: silver_tables state_core
SELECT employee_id, qualification_name, employee_location AS location, expires_on, state, evidence_reference
FROM qstate WHERE qualification_name ILIKE '%confined%' AND state = 'EXPIRED'
