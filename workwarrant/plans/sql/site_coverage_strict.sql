-- needs: silver_tables state_core clearance_core
WITH worst AS (
  SELECT location, work_date, employee_id,
         min(CASE clearance WHEN 'NOT_CLEARED' THEN 0 WHEN 'SUPERVISION_REQUIRED' THEN 1
                            WHEN 'CLEARED_EXPIRING' THEN 2 ELSE 3 END) AS r
  FROM clearance_all WHERE work_date > DATE '2025-09-30'
  GROUP BY location, work_date, employee_id
)
SELECT location, work_date, count(*) AS people, count(*) FILTER (WHERE r >= 2) AS cleared,
       count(*) FILTER (WHERE r = 1) AS supervision, count(*) FILTER (WHERE r = 0) AS blocked,
       CAST(round(100.0 * count(*) FILTER (WHERE r >= 2) / count(*), 1) AS DOUBLE) AS coverage_pct
FROM worst GROUP BY location, work_date
