-- Point-in-time roster rules in plain SQL at as-of 2025-09-30.  CTE fragment; needs silver_tables, state_core.
req_now AS (
  SELECT DISTINCT a.employee_id, r.qualification_id
  FROM silver_assignment a
  JOIN active_people p ON p.id = a.employee_id
  JOIN silver_wc_req r ON r.work_center_id = a.work_center_id
   AND (r.effective_to IS NULL OR r.effective_to > DATE '2025-09-30')
  UNION
  SELECT p.id, j.qualification_id
  FROM active_people p
  JOIN silver_job_req j ON j.job_description = p.descr
   AND (j.effective_to IS NULL OR j.effective_to > DATE '2025-09-30')
),
roster AS (
  SELECT p.locationname AS location, n.employee_id, p.supvid AS supervisor_id, n.qualification_id,
         q.name AS qualification_name, q.is_regulated, s.issued_on, coalesce(s.state, 'MISSING') AS qualification_state,
         s.expires_on, s.days_until_expiry
  FROM req_now n
  JOIN silver_people p ON p.id = n.employee_id
  LEFT JOIN silver_qualification q ON q.qualification_id = n.qualification_id
  LEFT JOIN qstate s ON s.employee_id = n.employee_id AND s.qualification_id = n.qualification_id
),
renewals AS (
  SELECT s.employee_id, s.qualification_id, s.issued_on, p.locationname AS location, p.deptname AS department,
         p.supvid AS supervisor_id, s.expires_on, s.days_until_expiry,
         CASE WHEN s.days_until_expiry < 0 THEN 'LAPSED' WHEN s.days_until_expiry <= 30 THEN 'DUE_30'
              WHEN s.days_until_expiry <= 60 THEN 'DUE_60' ELSE 'DUE_90' END AS bucket,
         s.is_regulated
  FROM qstate s JOIN silver_people p ON p.id = s.employee_id
  WHERE s.days_until_expiry IS NOT NULL AND s.days_until_expiry <= 90 AND s.revoked_on IS NULL
),
transfers AS (
  SELECT s.employee_id, s.work_date, s.scheduled_wc_code, s.actual_wc_code
  FROM silver_schedule s
  WHERE s.actual_wc_code IS NOT NULL AND s.actual_wc_code <> s.scheduled_wc_code
    AND EXISTS (SELECT 1 FROM silver_people p WHERE p.id = s.employee_id)
),
unplanned AS (
  SELECT DISTINCT t.employee_id, t.work_date, t.scheduled_wc_code, t.actual_wc_code, r.qualification_id,
         s.issued_on, coalesce(s.state, 'MISSING') AS qualification_state
  FROM transfers t
  JOIN silver_wc_req r ON r.work_center_id = t.actual_wc_code
   AND (r.effective_to IS NULL OR r.effective_to > t.work_date)
  JOIN silver_qualification q ON q.qualification_id = r.qualification_id
  LEFT JOIN qstate s ON s.employee_id = t.employee_id AND s.qualification_id = r.qualification_id
  WHERE coalesce(s.state, 'MISSING') NOT IN ('CURRENT', 'EXPIRING')
)
