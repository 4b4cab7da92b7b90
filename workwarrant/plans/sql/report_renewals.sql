-- needs: silver_tables state_core roster_core
SELECT employee_id, qualification_id, issued_on, days_until_expiry, bucket,
       (SELECT count(*) FROM renewals WHERE bucket = 'LAPSED') AS lapsed_total
FROM renewals
