-- needs: silver_tables state_core roster_core
SELECT location, count(DISTINCT employee_id) AS workers
FROM renewals WHERE location IS NOT NULL AND days_until_expiry BETWEEN 0 AND 90
GROUP BY location
