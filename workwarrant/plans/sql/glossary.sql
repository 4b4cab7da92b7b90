-- needs: silver_tables
WITH words AS (
  SELECT DISTINCT qualification_id, unnest(regexp_split_to_array(lower(name), '[^a-z0-9]+')) AS term
  FROM silver_qualification
),
common AS (
  SELECT qualification_id, list_sort(list(DISTINCT term)) AS common_terms FROM words WHERE length(term) >= 4
  GROUP BY qualification_id
),
wc AS (
  SELECT qualification_id, count(*) AS n FROM silver_wc_req
  WHERE effective_to IS NULL OR effective_to > DATE '2025-09-30' GROUP BY qualification_id
),
job AS (
  SELECT qualification_id, count(*) AS n FROM silver_job_req
  WHERE effective_to IS NULL OR effective_to > DATE '2025-09-30' GROUP BY qualification_id
)
SELECT q.qualification_id, q.name, coalesce(c.common_terms, CAST([] AS VARCHAR[])) AS common_terms,
       [q.qualification_id] AS abbreviations, coalesce(wc.n, 0) AS work_center_requirements,
       coalesce(job.n, 0) AS job_requirements
FROM silver_qualification q
LEFT JOIN common c ON c.qualification_id = q.qualification_id
LEFT JOIN wc ON wc.qualification_id = q.qualification_id
LEFT JOIN job ON job.qualification_id = q.qualification_id
