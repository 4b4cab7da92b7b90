-- needs: silver_tables state_core clearance_core crew_core
WITH overlap AS (
  SELECT sn.work_date, sn.seat_id, w.employee_id, count(*) AS overlap, max(sn.n) AS n
  FROM seat_need sn
  JOIN pool_people w ON w.plant = sn.plant
  JOIN held_now h ON h.employee_id = w.employee_id AND h.qualification_id = sn.qualification_id
  WHERE NOT EXISTS (SELECT 1 FROM eligible_pairs e WHERE e.work_date = sn.work_date AND e.seat_id = sn.seat_id)
  GROUP BY sn.work_date, sn.seat_id, w.employee_id
  HAVING count(*) < max(sn.n)
),
best AS (
  SELECT * FROM overlap
  QUALIFY row_number() OVER (PARTITION BY work_date, seat_id ORDER BY overlap DESC, employee_id) = 1
),
held_list AS (SELECT employee_id, list(qualification_id) AS held FROM held_now GROUP BY employee_id)
SELECT b.work_date, b.seat_id, b.employee_id, CAST(b.overlap AS INTEGER) AS overlap,
       list_sort(list_filter(s.required, lambda q: NOT list_contains(hl.held, q))) AS missing
FROM best b
JOIN seats s ON s.work_date = b.work_date AND s.seat_id = b.seat_id
JOIN held_list hl ON hl.employee_id = b.employee_id
