-- needs: silver_tables state_core clearance_core
SELECT location,
       CAST(round(100.0 * count(DISTINCT employee_id) FILTER (WHERE clearance IN ('CLEARED', 'CLEARED_EXPIRING'))
                  / count(DISTINCT employee_id), 1) AS DOUBLE) AS coverage_pct
FROM clearance_all WHERE location IS NOT NULL GROUP BY location
