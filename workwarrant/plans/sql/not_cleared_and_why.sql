-- needs: silver_tables state_core clearance_core
SELECT employee_id, employee_name, location, work_center_desc, qualification_name, reason
FROM clearance_reasons WHERE clearance = 'NOT_CLEARED'
