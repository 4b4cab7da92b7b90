-- needs: silver_tables state_core clearance_core
SELECT employee_id, work_date,
       CASE min(CASE clearance WHEN 'NOT_CLEARED' THEN 0 WHEN 'SUPERVISION_REQUIRED' THEN 1
                               WHEN 'CLEARED_EXPIRING' THEN 2 ELSE 3 END)
            WHEN 0 THEN 'NOT_CLEARED' WHEN 1 THEN 'SUPERVISION_REQUIRED' WHEN 2 THEN 'CLEARED_EXPIRING'
            ELSE 'CLEARED' END AS worst_clearance,
       count(*) FILTER (WHERE clearance = 'NOT_CLEARED') AS n_not_cleared,
       count(*) FILTER (WHERE clearance = 'SUPERVISION_REQUIRED') AS n_supervision,
       count(*) FILTER (WHERE clearance = 'CLEARED_EXPIRING') AS n_expiring,
       count(*) FILTER (WHERE clearance = 'CLEARED') AS n_cleared,
       list_sort(list({'work_center_id': work_center_id, 'qualification_id': qualification_id,
                       'clearance': clearance})) AS requirements
FROM clearance_all
WHERE work_date > DATE '2025-09-30'
GROUP BY employee_id, work_date
