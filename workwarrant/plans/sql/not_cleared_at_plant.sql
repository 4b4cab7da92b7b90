-- needs: silver_tables state_core clearance_core
SELECT employee_id, employee_name, qualification_name, reason
FROM clearance_reasons WHERE clearance = 'NOT_CLEARED' AND location = (SELECT locationname FROM largest_plant)
