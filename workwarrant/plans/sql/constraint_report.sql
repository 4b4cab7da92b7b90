SELECT 'scope_enum' AS rule, count(*) FILTER (WHERE scope IS NULL OR scope NOT IN ('PORTABLE', 'SITE_SPECIFIC', 'ASSET_SPECIFIC')) AS violations FROM qualification
UNION ALL SELECT 'rollout_enum', count(*) FILTER (WHERE rollout_status IS NULL OR rollout_status NOT IN ('LIVE', 'IN_FLIGHT', 'PLANNED')) FROM site
UNION ALL SELECT 'wc_window', count(*) FILTER (WHERE effective_to <= effective_from) FROM workcenter_requirement
UNION ALL SELECT 'job_window', count(*) FILTER (WHERE effective_to <= effective_from) FROM job_requirement
UNION ALL SELECT 'holding_window', count(*) FILTER (WHERE expires_on <= issued_on) FROM employee_qualification
UNION ALL SELECT 'holding_credential_fk', count(*) FROM employee_qualification h
  WHERE h.qualification_id IS NOT NULL AND h.qualification_id NOT IN (SELECT qualification_id FROM qualification WHERE qualification_id IS NOT NULL)
UNION ALL SELECT 'holding_person_fk', count(*) FROM employee_qualification h
  WHERE h.employee_id IS NOT NULL AND h.employee_id NOT IN (SELECT id FROM hr_employee WHERE id IS NOT NULL)
UNION ALL SELECT 'schedule_person_fk', count(*) FROM schedule_history s
  WHERE s.employee_id IS NOT NULL AND s.employee_id NOT IN (SELECT id FROM hr_employee WHERE id IS NOT NULL)
UNION ALL SELECT 'status_enum', count(*) FILTER (WHERE assignment_status IS NULL OR assignment_status NOT IN ('WORKED', 'TRANSFERRED', 'ABSENT', 'SCHEDULED')) FROM schedule_history
UNION ALL SELECT 'ledger_status_enum', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('PENDING', 'SUPERVISED', 'WAIVED')) FROM first_performance
UNION ALL SELECT 'person_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT id, count(*) AS n FROM hr_employee WHERE id IS NOT NULL GROUP BY id)
UNION ALL SELECT 'enrolment_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT session_id, employee_id, count(*) AS n FROM training_enrolment WHERE session_id IS NOT NULL AND employee_id IS NOT NULL GROUP BY 1, 2)
UNION ALL SELECT 'case_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT case_number, count(*) AS n FROM recordable_incident WHERE case_number IS NOT NULL GROUP BY case_number)
