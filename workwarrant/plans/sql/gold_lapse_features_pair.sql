-- needs: silver_tables
WITH enrol AS (
  SELECT nullif(trim(employee_id), '') AS employee_id, nullif(trim(status), '') AS status FROM training_enrolment
)
SELECT h.employee_id, h.qualification_id, p.locationname AS location, q.is_regulated,
       CAST(max(h.expires_on) - DATE '2025-09-30' AS INTEGER) AS days_to_expiry,
       count(*) FILTER (WHERE h.expires_on < DATE '2025-09-30') AS prior_lapse_count,
       count(*) AS total_certs_held,
       (SELECT count(*) FROM enrol t WHERE t.employee_id = h.employee_id AND t.status IN ('ENROLLED', 'WAITLIST'))
         AS training_backlog,
       (SELECT count(*) FROM silver_schedule s WHERE s.employee_id = h.employee_id
          AND s.work_date BETWEEN DATE '2025-09-30' AND DATE '2025-10-14') AS schedule_pressure,
       CAST(NULL AS BOOLEAN) AS lapsed_before_next_hazardous_job
FROM silver_holdings h
JOIN silver_people p ON p.id = h.employee_id
JOIN silver_qualification q ON q.qualification_id = h.qualification_id
GROUP BY h.employee_id, h.qualification_id, p.locationname, q.is_regulated
