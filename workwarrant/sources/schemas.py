"""Declared schemas of the raw extracts, one per entity.

Readers never infer: every batch and stream read passes one of these.
"""

from __future__ import annotations

def _schema(spec: str) -> str:
    return spec


# DDL text per entity; ``DataFrameReader.schema`` and ``DataStreamReader.schema``
# take it as is.
RAW_SCHEMAS: dict[str, str] = {
    "qualification": _schema(
        "qualification_id string, name string, is_regulated boolean, regulation_reference string, "
        "requires_supervised_first_performance boolean, scope string, validity_months int, "
        "renewal_warning_days int, practical_evaluation_months int, requires_competent_person boolean"
    ),
    "site": _schema(
        "site_id string, locationname string, label string, city string, state string, latitude double, "
        "longitude double, site_type string, rollout_status string, rollout_on date, headcount_estimate int"
    ),
    "workcenter_requirement": _schema(
        "work_center_id string, qualification_id string, effective_from date, effective_to date"
    ),
    "job_requirement": _schema(
        "job_description string, qualification_id string, effective_from date, effective_to date"
    ),
    "hr_employee": _schema(
        "id string, name string, email string, locationname string, deptname string, descr string, "
        "supvid string, supvname string, careerleveldescription string, paystatus string, city string, "
        "state string, jobentrydate date, hazcom_trained_on date, workforce string"
    ),
    "employee_qualification": _schema(
        "employee_id string, qualification_id string, issued_on date, expires_on date, revoked_on date, "
        "revoked_reason string, scoped_to string, evidence_reference string"
    ),
    "schedule_history": _schema(
        "employee_id string, work_date date, scheduled_wc_code string, scheduled_wc_desc string, "
        "actual_wc_code string, actual_wc_desc string, scheduled_hours string, worked_hours string, "
        "variance_hours string, wc_count_on_date int, has_transfer_on_date string, assignment_status string, "
        "extracted_at timestamp"
    ),
    "current_assignment": _schema(
        "employee_id string, work_center_id string, work_center_desc string, work_center_source string, "
        "effective_date date"
    ),
    "first_performance": _schema(
        "first_performance_id bigint, employee_id string, qualification_id string, work_center_id string, "
        "work_date date, status string, supervised_by string, supervised_on date, waived_by string, "
        "waiver_reason string, recorded_at timestamp"
    ),
    "training_session": _schema(
        "session_id bigint, qualification_id string, title string, audience string, delivery string, "
        "site_id string, starts_on date, seats int, instructor string"
    ),
    "training_enrolment": _schema("enrolment_id bigint, session_id bigint, employee_id string, status string"),
    "recordable_incident": _schema(
        "recordable_incident_id bigint, case_number string, employee_id string, site_id string, "
        "incident_on date, work_center_id string, classification string, days_away int, "
        "days_restricted int, description string"
    ),
    "acknowledgment": _schema(
        "acknowledgment_id bigint, employee_id string, qualification_id string, policy_id string, subject string, "
        "kind string, statement string, signed_on timestamp, method string, signed_by_name string, "
        "proxy_for string, trainer_name string, location string, document_ref string, superseded_by bigint"
    ),
    "practical_evaluation": _schema(
        "practical_evaluation_id bigint, employee_id string, qualification_id string, evaluated_on date, "
        "evaluator_name string, outcome string"
    ),
    "stored_question": _schema("question_id bigint, asked_by string, asked_at timestamp, question string"),
    "finding_register": _schema(
        "finding_id bigint, finding_type string, location string, employee_id string, qualification_id string, "
        "opened_on date, closed_on date"
    ),
    "conversations": _schema("conv_id bigint, turn bigint, role string, text string"),
}
