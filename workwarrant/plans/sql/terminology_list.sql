-- needs: silver_tables
WITH terms AS (
  SELECT DISTINCT qualification_id, term, 'COMMON' AS kind
  FROM (SELECT qualification_id, unnest(regexp_split_to_array(lower(name), '[^a-z0-9]+')) AS term
        FROM silver_qualification)
  WHERE length(term) >= 4
  UNION
  SELECT qualification_id, qualification_id, 'ABBREVIATION' FROM silver_qualification
)
SELECT t.qualification_id, t.term, t.kind, q.name AS qualification_name
FROM terms t JOIN silver_qualification q ON q.qualification_id = t.qualification_id
