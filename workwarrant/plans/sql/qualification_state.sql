-- needs: silver_tables state_core
SELECT employee_id, qualification_id, issued_on, expires_on, revoked_on, revoked_reason, scoped_to,
       employee_location, state, days_until_expiry
FROM qstate
