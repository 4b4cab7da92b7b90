-- needs: silver_tables state_core
SELECT employee_id, qualification_name, state, scoped_to, employee_location FROM qstate WHERE state = 'OUT_OF_SCOPE'
