-- Credentials that shifts need, and the state of every holding, at as-of 2025-09-30.
-- CTE fragment; needs silver_tables.
req_src AS (
  SELECT s.employee_id, s.work_date, s.scheduled_wc_code AS work_center_id,
         s.scheduled_wc_desc AS work_center_desc, w.qualification_id, 'WORK_CENTER' AS source
  FROM silver_schedule s
  JOIN silver_wc_req w
    ON w.work_center_id = s.scheduled_wc_code AND w.effective_from <= s.work_date
   AND (w.effective_to IS NULL OR w.effective_to > s.work_date)
  UNION ALL
  SELECT s.employee_id, s.work_date, s.scheduled_wc_code, s.scheduled_wc_desc, j.qualification_id, 'JOB'
  FROM silver_schedule s
  JOIN silver_people p ON p.id = s.employee_id
  JOIN silver_job_req j
    ON j.job_description = p.descr AND j.effective_from <= s.work_date
   AND (j.effective_to IS NULL OR j.effective_to > s.work_date)
),
requirement_rows AS (
  SELECT employee_id, work_date, work_center_id, qualification_id, max(work_center_desc) AS work_center_desc,
         string_agg(DISTINCT source, '+' ORDER BY source) AS requirement_source
  FROM req_src
  GROUP BY employee_id, work_date, work_center_id, qualification_id
),
qstate AS (
  SELECT h.*, p.locationname AS employee_location, q.name AS qualification_name, q.is_regulated, q.scope,
         q.requires_supervised_first_performance,
         CASE WHEN h.revoked_on <= DATE '2025-09-30' THEN 'REVOKED'
              WHEN h.expires_on < DATE '2025-09-30' THEN 'EXPIRED'
              WHEN q.scope IN ('SITE_SPECIFIC', 'ASSET_SPECIFIC') AND h.scoped_to IS NOT NULL
                   AND p.locationname IS NOT NULL AND h.scoped_to <> p.locationname THEN 'OUT_OF_SCOPE'
              WHEN h.expires_on <= DATE '2025-09-30' + q.renewal_warning_days THEN 'EXPIRING'
              ELSE 'CURRENT' END AS state,
         CAST(h.expires_on - DATE '2025-09-30' AS INTEGER) AS days_until_expiry
  FROM silver_holdings h
  JOIN silver_qualification q ON q.qualification_id = h.qualification_id
  JOIN silver_people p ON p.id = h.employee_id
),
best_state AS (
  SELECT * FROM qstate
  QUALIFY row_number() OVER (
    PARTITION BY employee_id, qualification_id
    ORDER BY CASE state WHEN 'CURRENT' THEN 0 WHEN 'EXPIRING' THEN 1 WHEN 'OUT_OF_SCOPE' THEN 2
                        WHEN 'EXPIRED' THEN 3 WHEN 'REVOKED' THEN 4 ELSE 5 END,
             expires_on DESC NULLS FIRST, issued_on DESC) = 1
)
