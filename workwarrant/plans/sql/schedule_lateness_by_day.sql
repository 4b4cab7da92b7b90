SELECT work_date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(extracted_at AS DATE) - work_date > 2) AS late_rows,
       CAST(max(CAST(extracted_at AS DATE) - work_date) AS INTEGER) AS max_lateness
FROM schedule_history GROUP BY work_date
