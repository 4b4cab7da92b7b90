-- needs: silver_tables state_core roster_core
SELECT location, count(DISTINCT employee_id) AS people,
       count(DISTINCT employee_id) FILTER (WHERE qualification_state NOT IN ('CURRENT', 'EXPIRING')) AS people_with_gaps,
       count(DISTINCT employee_id)
         - count(DISTINCT employee_id) FILTER (WHERE qualification_state NOT IN ('CURRENT', 'EXPIRING')) AS compliant
FROM roster WHERE is_regulated
GROUP BY location
