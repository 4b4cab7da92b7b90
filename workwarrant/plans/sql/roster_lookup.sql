-- needs: silver_tables state_core
SELECT p.id AS employee_id, p.name, p.locationname AS location,
       (SELECT count(*) FROM qstate s WHERE s.employee_id = p.id AND s.is_regulated
          AND s.state IN ('CURRENT', 'EXPIRING')) AS current_regulated
FROM active_people p
