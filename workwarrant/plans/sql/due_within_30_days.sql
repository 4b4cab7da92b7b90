-- needs: silver_tables state_core roster_core
SELECT r.employee_id, p.name AS employee_name, r.location, q.name AS qualification_name, r.expires_on, r.days_until_expiry
FROM renewals r LEFT JOIN silver_people p ON p.id = r.employee_id
LEFT JOIN silver_qualification q ON q.qualification_id = r.qualification_id
WHERE r.bucket = 'DUE_30'
