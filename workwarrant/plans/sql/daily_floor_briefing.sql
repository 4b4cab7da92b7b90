-- needs: silver_tables state_core clearance_core roster_core
WITH floor AS (
  SELECT location, count(DISTINCT employee_id) AS scheduled,
         count(DISTINCT employee_id) FILTER (WHERE clearance = 'NOT_CLEARED') AS blocked,
         count(DISTINCT employee_id) FILTER (WHERE clearance = 'SUPERVISION_REQUIRED') AS supervision
  FROM clearance_all WHERE work_date = DATE '2025-10-01' GROUP BY location
),
tr AS (
  SELECT p.locationname AS location, count(DISTINCT u.employee_id) AS n
  FROM unplanned u JOIN silver_people p ON p.id = u.employee_id
  WHERE u.work_date BETWEEN DATE '2025-09-24' AND DATE '2025-09-30' GROUP BY p.locationname
),
rn AS (SELECT location, count(*) AS n FROM renewals WHERE bucket = 'DUE_30' GROUP BY location)
SELECT f.location, f.scheduled, f.blocked, f.supervision, coalesce(tr.n, 0) AS transfers_7d,
       coalesce(rn.n, 0) AS renewals_due_30
FROM floor f
LEFT JOIN tr ON tr.location IS NOT DISTINCT FROM f.location
LEFT JOIN rn ON rn.location IS NOT DISTINCT FROM f.location
