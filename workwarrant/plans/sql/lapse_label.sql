-- needs: silver_tables state_core
WITH snaps AS (
  SELECT CAST(unnest(generate_series(DATE '2023-07-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot_on
),
reg_hold AS (
  SELECT h.* FROM silver_holdings h JOIN silver_qualification q ON q.qualification_id = h.qualification_id
  WHERE q.is_regulated
),
valid AS (
  SELECT DISTINCT h.employee_id, h.qualification_id, s.snapshot_on
  FROM reg_hold h JOIN snaps s
    ON h.issued_on <= s.snapshot_on AND (h.expires_on IS NULL OR h.expires_on > s.snapshot_on)
   AND (h.revoked_on IS NULL OR h.revoked_on > s.snapshot_on)
),
nxt AS (
  SELECT v.*, (SELECT min(r.work_date) FROM requirement_rows r
               WHERE r.employee_id = v.employee_id AND r.qualification_id = v.qualification_id
                 AND r.work_date > v.snapshot_on) AS next_job_on
  FROM valid v
)
SELECT employee_id, qualification_id, snapshot_on, next_job_on,
       NOT EXISTS (SELECT 1 FROM reg_hold h
                   WHERE h.employee_id = n.employee_id AND h.qualification_id = n.qualification_id
                     AND h.issued_on <= n.next_job_on AND (h.expires_on IS NULL OR h.expires_on > n.next_job_on)
                     AND (h.revoked_on IS NULL OR h.revoked_on > n.next_job_on)) AS lapsed_before_next_hazardous_job
FROM nxt n WHERE next_job_on IS NOT NULL
