-- needs: silver_tables state_core clearance_core
SELECT location, count(DISTINCT employee_id) AS scheduled_workers,
       count(DISTINCT employee_id) FILTER (WHERE clearance IN ('CLEARED', 'CLEARED_EXPIRING')) AS cleared_workers,
       count(DISTINCT employee_id) FILTER (WHERE clearance = 'NOT_CLEARED') AS blocked_workers,
       count(DISTINCT employee_id) FILTER (WHERE clearance = 'SUPERVISION_REQUIRED') AS supervision_required_workers,
       CAST(round(100.0 * count(DISTINCT employee_id) FILTER (WHERE clearance IN ('CLEARED', 'CLEARED_EXPIRING'))
                  / count(DISTINCT employee_id), 1) AS DOUBLE) AS coverage_pct
FROM clearance_all
GROUP BY location
