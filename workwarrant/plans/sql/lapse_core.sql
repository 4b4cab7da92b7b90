-- Lapse-risk features in plain SQL at two as-of dates (2025-09-30 and the 2025-03-31 baseline).
-- CTE fragment; needs silver_tables.
feat_dates AS (SELECT * FROM (VALUES (DATE '2025-09-30'), (DATE '2025-03-31')) t(as_of)),
unrevoked AS (SELECT * FROM silver_holdings WHERE revoked_on IS NULL),
pair_exp AS (
  SELECT employee_id, qualification_id, max(expires_on) AS max_exp FROM unrevoked GROUP BY employee_id, qualification_id
),
chain AS (
  SELECT employee_id, issued_on,
         lag(expires_on) OVER (PARTITION BY employee_id, qualification_id ORDER BY issued_on) AS prev_expires_on
  FROM unrevoked
),
renew AS (
  SELECT employee_id, count(*) AS renewals, count(*) FILTER (WHERE issued_on <= prev_expires_on) AS early
  FROM chain WHERE prev_expires_on IS NOT NULL GROUP BY employee_id
),
enrol AS (
  SELECT nullif(trim(employee_id), '') AS employee_id, nullif(trim(status), '') AS status FROM training_enrolment
),
features AS (
  SELECT d.as_of, p.employee_id, p.qualification_id, e.locationname AS location, q.is_regulated,
         CAST(p.max_exp - d.as_of AS INTEGER) AS days_to_expiry,
         (SELECT count(*) FROM unrevoked u WHERE u.employee_id = p.employee_id AND u.expires_on < d.as_of)
           AS prior_lapse_count,
         (SELECT count(DISTINCT u.qualification_id) FROM unrevoked u WHERE u.employee_id = p.employee_id)
           AS total_certs_held,
         (SELECT count(*) FROM enrol t WHERE t.employee_id = p.employee_id AND t.status IN ('ENROLLED', 'WAITLIST'))
           AS training_backlog,
         (SELECT count(*) FROM silver_schedule s
           WHERE s.employee_id = p.employee_id AND s.work_date BETWEEN d.as_of AND d.as_of + 14) AS schedule_pressure,
         coalesce(CAST(round(CAST(r.early AS DECIMAL(20, 6)) / CAST(r.renewals AS DECIMAL(20, 6)), 3) AS DOUBLE), 0.5)
           AS proactive_renewal_behavior
  FROM pair_exp p
  CROSS JOIN feat_dates d
  JOIN silver_people e ON e.id = p.employee_id
  JOIN silver_qualification q ON q.qualification_id = p.qualification_id
  LEFT JOIN renew r ON r.employee_id = p.employee_id
),
imputed AS (
  SELECT as_of, employee_id, qualification_id,
         coalesce(CAST(days_to_expiry AS DOUBLE), 3650.0) AS days_to_expiry,
         CAST(prior_lapse_count AS DOUBLE) AS prior_lapse_count, CAST(total_certs_held AS DOUBLE) AS total_certs_held,
         CAST(training_backlog AS DOUBLE) AS training_backlog, CAST(schedule_pressure AS DOUBLE) AS schedule_pressure,
         CASE WHEN is_regulated THEN 1.0 ELSE 0.0 END AS is_regulated,
         CAST(proactive_renewal_behavior AS DOUBLE) AS proactive_renewal_behavior
  FROM features
),
imputed_long AS (
  UNPIVOT imputed ON days_to_expiry, prior_lapse_count, total_certs_held, training_backlog, schedule_pressure,
                     is_regulated, proactive_renewal_behavior
  INTO NAME feature VALUE v
),
edges AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
           AS q, min(v) AS mn, max(v) AS mx
  FROM imputed_long WHERE as_of = DATE '2025-03-31' GROUP BY feature
),
edge_list AS (
  SELECT feature, CASE WHEN len(q) < 3 THEN [mn, CASE WHEN mn = mx THEN mn + 1e-6 ELSE (mn + mx) / 2 END, mx]
                       ELSE q END AS e
  FROM edges
),
binned AS (
  SELECT l.as_of, l.feature, len(list_filter(x.e[2:len(x.e) - 1], lambda b: b <= l.v)) AS bin
  FROM imputed_long l JOIN edge_list x ON x.feature = l.feature
),
shares AS (
  SELECT as_of, feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY as_of, feature) AS share
  FROM binned GROUP BY as_of, feature, bin
),
all_bins AS (SELECT feature, unnest(range(0, len(e) - 1)) AS bin FROM edge_list),
psi_rows AS (
  SELECT b.feature,
         sum((greatest(coalesce(a.share, 0), 1e-6) - greatest(coalesce(x.share, 0), 1e-6))
             * ln(greatest(coalesce(a.share, 0), 1e-6) / greatest(coalesce(x.share, 0), 1e-6))) AS psi
  FROM all_bins b
  LEFT JOIN shares x ON x.feature = b.feature AND x.bin = b.bin AND x.as_of = DATE '2025-03-31'
  LEFT JOIN shares a ON a.feature = b.feature AND a.bin = b.bin AND a.as_of = DATE '2025-09-30'
  GROUP BY b.feature
)
