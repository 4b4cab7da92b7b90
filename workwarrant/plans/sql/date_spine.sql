SELECT CAST(d AS DATE) AS day, nullif(trim(s.site_id), '') AS site_id, CAST(dayofweek(CAST(d AS DATE)) AS INTEGER) AS dow
FROM unnest(generate_series(DATE '2025-09-03', DATE '2025-09-30', INTERVAL 1 DAY)) t(d)
CROSS JOIN site s
