-- Silver tables in plain SQL: trimmed text, blanks as NULL, drop rules, one row per key.
-- CTE fragment: spliced in front of the checks that need it.
silver_people AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY paystatus ASC NULLS LAST, deptname ASC NULLS LAST, name ASC NULLS LAST,
               locationname ASC NULLS LAST, descr ASC NULLS LAST, supvid ASC NULLS LAST, email ASC NULLS LAST,
               supvname ASC NULLS LAST, careerleveldescription ASC NULLS LAST, city ASC NULLS LAST,
               state ASC NULLS LAST, jobentrydate ASC NULLS LAST, hazcom_trained_on ASC NULLS LAST,
               workforce ASC NULLS LAST) AS rn
    FROM (
      SELECT nullif(trim(id), '') AS id, nullif(trim(name), '') AS name, nullif(trim(email), '') AS email,
             nullif(trim(locationname), '') AS locationname, nullif(trim(deptname), '') AS deptname,
             nullif(trim(descr), '') AS descr, nullif(trim(supvid), '') AS supvid,
             nullif(trim(supvname), '') AS supvname,
             nullif(trim(careerleveldescription), '') AS careerleveldescription,
             nullif(trim(paystatus), '') AS paystatus, nullif(trim(city), '') AS city,
             nullif(trim(state), '') AS state, jobentrydate, hazcom_trained_on,
             nullif(trim(workforce), '') AS workforce
      FROM hr_employee) t
    WHERE id IS NOT NULL) s
  WHERE rn = 1
),
silver_holdings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY employee_id, qualification_id, issued_on
      ORDER BY expires_on DESC NULLS FIRST, revoked_on ASC NULLS LAST, revoked_reason ASC NULLS LAST,
               scoped_to ASC NULLS LAST, evidence_reference ASC NULLS LAST) AS rn
    FROM (
      SELECT nullif(trim(employee_id), '') AS employee_id, nullif(trim(qualification_id), '') AS qualification_id,
             issued_on, expires_on, revoked_on, nullif(trim(revoked_reason), '') AS revoked_reason,
             nullif(trim(scoped_to), '') AS scoped_to, nullif(trim(evidence_reference), '') AS evidence_reference
      FROM employee_qualification) t
    WHERE employee_id IS NOT NULL AND qualification_id IS NOT NULL AND issued_on IS NOT NULL
      AND (expires_on IS NULL OR expires_on > issued_on)) s
  WHERE rn = 1
),
silver_schedule AS (
  SELECT * EXCLUDE (rn, worked_text) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY employee_id, work_date, scheduled_wc_code
      ORDER BY extracted_at DESC, assignment_status ASC NULLS LAST, actual_wc_code ASC NULLS LAST,
               worked_text ASC NULLS LAST, scheduled_wc_desc ASC NULLS LAST, actual_wc_desc ASC NULLS LAST,
               scheduled_hours ASC NULLS LAST, worked_hours ASC NULLS LAST, variance_hours ASC NULLS LAST,
               wc_count_on_date ASC NULLS LAST, has_transfer_on_date ASC NULLS LAST) AS rn
    FROM (
      SELECT nullif(trim(employee_id), '') AS employee_id, work_date,
             nullif(trim(scheduled_wc_code), '') AS scheduled_wc_code,
             nullif(trim(scheduled_wc_desc), '') AS scheduled_wc_desc,
             nullif(trim(actual_wc_code), '') AS actual_wc_code,
             nullif(trim(actual_wc_desc), '') AS actual_wc_desc,
             try_cast(nullif(trim(scheduled_hours), '') AS DOUBLE) AS scheduled_hours,
             try_cast(nullif(trim(worked_hours), '') AS DOUBLE) AS worked_hours,
             try_cast(nullif(trim(variance_hours), '') AS DOUBLE) AS variance_hours,
             wc_count_on_date,
             CASE lower(trim(has_transfer_on_date)) WHEN 'true' THEN true WHEN 'false' THEN false END
               AS has_transfer_on_date,
             nullif(trim(assignment_status), '') AS assignment_status, extracted_at,
             nullif(trim(worked_hours), '') AS worked_text
      FROM schedule_history) t
    WHERE employee_id IS NOT NULL AND work_date IS NOT NULL) s
  WHERE rn = 1
),
silver_wc_req AS (
  SELECT work_center_id, qualification_id, effective_from, effective_to FROM (
    SELECT *, row_number() OVER (
      PARTITION BY work_center_id, qualification_id, effective_from ORDER BY effective_to DESC NULLS FIRST) AS rn
    FROM (
      SELECT nullif(trim(work_center_id), '') AS work_center_id,
             nullif(trim(qualification_id), '') AS qualification_id, effective_from, effective_to
      FROM workcenter_requirement) t
    WHERE work_center_id IS NOT NULL AND qualification_id IS NOT NULL AND effective_from IS NOT NULL
      AND (effective_to IS NULL OR effective_to > effective_from)) s
  WHERE rn = 1
),
silver_job_req AS (
  SELECT job_description, qualification_id, effective_from, effective_to FROM (
    SELECT *, row_number() OVER (
      PARTITION BY job_description, qualification_id, effective_from ORDER BY effective_to DESC NULLS FIRST) AS rn
    FROM (
      SELECT nullif(trim(job_description), '') AS job_description,
             nullif(trim(qualification_id), '') AS qualification_id, effective_from, effective_to
      FROM job_requirement) t
    WHERE job_description IS NOT NULL AND qualification_id IS NOT NULL AND effective_from IS NOT NULL
      AND (effective_to IS NULL OR effective_to > effective_from)) s
  WHERE rn = 1
),
silver_qualification AS (
  SELECT nullif(trim(qualification_id), '') AS qualification_id, nullif(trim(name), '') AS name, is_regulated,
         nullif(trim(regulation_reference), '') AS regulation_reference,
         requires_supervised_first_performance, nullif(trim(scope), '') AS scope, validity_months,
         renewal_warning_days, practical_evaluation_months, requires_competent_person
  FROM qualification
  WHERE nullif(trim(qualification_id), '') IS NOT NULL
),
ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY employee_id, qualification_id, work_center_id
      ORDER BY recorded_at DESC, first_performance_id DESC) AS rn
    FROM (
      SELECT first_performance_id, nullif(trim(employee_id), '') AS employee_id,
             nullif(trim(qualification_id), '') AS qualification_id,
             nullif(trim(work_center_id), '') AS work_center_id, work_date, nullif(trim(status), '') AS status,
             recorded_at
      FROM first_performance) t) s
  WHERE rn = 1
),
silver_assignment AS (
  SELECT nullif(trim(employee_id), '') AS employee_id, nullif(trim(work_center_id), '') AS work_center_id,
         nullif(trim(work_center_desc), '') AS work_center_desc, effective_date
  FROM current_assignment
),
active_people AS (
  SELECT * FROM silver_people WHERE paystatus = 'A'
)
