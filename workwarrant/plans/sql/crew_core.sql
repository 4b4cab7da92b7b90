-- Crew seats, qualified pool and candidate pairs in plain SQL at as-of 2025-09-30.
-- CTE fragment; needs silver_tables, state_core, clearance_core.
seat_rows AS (
  SELECT c.*,
         CASE clearance WHEN 'NOT_CLEARED' THEN 0 WHEN 'SUPERVISION_REQUIRED' THEN 1
                        WHEN 'CLEARED_EXPIRING' THEN 2 ELSE 3 END AS rk,
         CASE WHEN qualification_state = 'MISSING' THEN 'No record of ' || coalesce(qualification_name, qualification_id)
              WHEN qualification_state = 'EXPIRED' THEN coalesce(qualification_name, qualification_id) || ' lapsed '
                   || CAST(CAST(DATE '2025-09-30' - expires_on AS INTEGER) AS VARCHAR) || ' days ago'
              WHEN qualification_state = 'REVOKED' THEN coalesce(qualification_name, qualification_id) || ' revoked: '
                   || coalesce(revoked_reason, 'no reason recorded')
              WHEN qualification_state = 'OUT_OF_SCOPE' THEN coalesce(qualification_name, qualification_id)
                   || ' is authorized for ' || scoped_to || ', not ' || location
              WHEN clearance = 'SUPERVISION_REQUIRED' THEN 'First time performing '
                   || coalesce(qualification_name, qualification_id) || ', in ' || work_center_desc
                   || '. Supervised performance required.'
              WHEN qualification_state = 'EXPIRING' THEN coalesce(qualification_name, qualification_id)
                   || ' expires in ' || CAST(days_until_expiry AS VARCHAR) || ' days'
              ELSE 'Current' END AS reason
  FROM clearance_all c
  WHERE work_date > DATE '2025-09-30' AND coalesce(is_regulated, false)
),
seats AS (
  SELECT work_date, work_center_id || '|' || employee_id AS seat_id, max(location) AS plant, work_center_id,
         employee_id AS scheduled_id, list_sort(list(DISTINCT qualification_id)) AS required,
         min({'rk': rk, 'q': qualification_id, 'reason': reason}) AS worst,
         bool_or(clearance = 'SUPERVISION_REQUIRED') AS first_time_regulated
  FROM seat_rows GROUP BY work_date, work_center_id, employee_id
),
seat_need AS (
  SELECT work_date, seat_id, plant, unnest(required) AS qualification_id, len(required) AS n FROM seats
),
held_now AS (
  SELECT DISTINCT employee_id, qualification_id FROM qstate
  WHERE is_regulated AND state IN ('CURRENT', 'EXPIRING')
),
pool_people AS (
  SELECT p.id AS employee_id, p.locationname AS plant,
         coalesce(lower(p.careerleveldescription) LIKE '%supervisor%'
                  OR lower(p.careerleveldescription) LIKE '%manager%', false) AS supervisory
  FROM active_people p
  WHERE EXISTS (SELECT 1 FROM held_now h WHERE h.employee_id = p.id)
),
eligible_pairs AS (
  SELECT sn.work_date, sn.seat_id, w.employee_id
  FROM seat_need sn
  JOIN pool_people w ON w.plant = sn.plant
  JOIN held_now h ON h.employee_id = w.employee_id AND h.qualification_id = sn.qualification_id
  GROUP BY sn.work_date, sn.seat_id, w.employee_id, sn.n
  HAVING count(*) = sn.n
)
