-- needs: silver_tables state_core roster_core
SELECT r.employee_id, p.name AS employee_name, r.location, r.qualification_id, r.expires_on, r.days_until_expiry
FROM renewals r LEFT JOIN silver_people p ON p.id = r.employee_id
WHERE r.is_regulated
