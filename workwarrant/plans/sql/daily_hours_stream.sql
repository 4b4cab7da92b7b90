-- needs: silver_tables
SELECT work_date, coalesce(actual_wc_code, scheduled_wc_code) AS work_center_id, count(*) AS shifts,
       sum(worked_hours) AS worked_hours
FROM silver_schedule WHERE assignment_status IN ('WORKED', 'TRANSFERRED')
GROUP BY work_date, coalesce(actual_wc_code, scheduled_wc_code)
