-- needs: silver_tables state_core clearance_core
WITH cov AS (
  SELECT location, count(DISTINCT employee_id) FILTER (WHERE clearance = 'NOT_CLEARED') AS blocked_workers
  FROM clearance_all WHERE location IS NOT NULL GROUP BY location
)
SELECT location, blocked_workers FROM cov WHERE blocked_workers = (SELECT max(blocked_workers) FROM cov)
