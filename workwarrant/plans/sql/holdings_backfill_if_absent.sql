-- needs: silver_tables
SELECT employee_id, qualification_id, issued_on, expires_on, revoked_on FROM silver_holdings
