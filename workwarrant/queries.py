"""Every query as a function of ``(spark, folder)``.

``folder`` holds one parquet file (or folder) per raw extract, named after the
entity.  Parameters keep the defaults the reports use; pass them by keyword to
ask a different question (another as-of date, another horizon, ...).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from workwarrant.functions.columns import DEFAULT_AS_OF
from workwarrant.plans import (
    alerts,
    clearance,
    compliance,
    corpus,
    crew,
    foresight,
    lapse,
    lapse_drivers,
    lapse_jobs,
    learning,
    marts,
    network,
    questions,
    roster,
    runs,
    seat_plan,
    signoff,
    staffing,
)
from workwarrant.sources.extracts import Extracts
from workwarrant.streaming import jobs as streams

Date = dt.date


# ------------------------------------------------------------------ clearance
def requirement_for_shift(spark: SparkSession, folder: str) -> DataFrame:
    return clearance.requirement_for_shift(Extracts(spark, folder))


def qualification_state(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return clearance.qualification_state(Extracts(spark, folder), as_of)


def worked_days(spark: SparkSession, folder: str) -> DataFrame:
    return clearance.worked_days(Extracts(spark, folder))


def exercised_credentials(spark: SparkSession, folder: str) -> DataFrame:
    return clearance.exercised_credentials(Extracts(spark, folder))


def first_time_at_work_center(spark: SparkSession, folder: str) -> DataFrame:
    return clearance.first_time_at_work_center(Extracts(spark, folder))


def first_time_performing(spark: SparkSession, folder: str) -> DataFrame:
    return clearance.first_time_performing(Extracts(spark, folder))


def shift_clearance(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return clearance.shift_clearance(Extracts(spark, folder), as_of)


def shift_clearance_best(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return clearance.shift_clearance_best(Extracts(spark, folder), as_of)


def clearance_reason(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return clearance.clearance_reason(Extracts(spark, folder), as_of)


def worst_verdict_per_person(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return clearance.worst_verdict_per_person(Extracts(spark, folder), as_of)


def held_on_day(spark: SparkSession, folder: str) -> DataFrame:
    return clearance.held_on_day(Extracts(spark, folder))


# ------------------------------------------------------------------ roster
def requirement_as_of_now(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return roster.requirement_as_of_now(Extracts(spark, folder), as_of)


def site_roster(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return roster.site_roster(Extracts(spark, folder), as_of)


def site_roster_summary(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return roster.site_roster_summary(Extracts(spark, folder), as_of)


def unplanned_transfer(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return roster.unplanned_transfer(Extracts(spark, folder), as_of)


def transfer_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    return roster.transfer_point_in_time(Extracts(spark, folder))


def renewal_worklist(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return roster.renewal_worklist(Extracts(spark, folder), as_of)


def renewal_buckets(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return roster.renewal_buckets(Extracts(spark, folder), as_of)


def credential_counts(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return roster.credential_counts(Extracts(spark, folder), as_of)


def incident_review(spark: SparkSession, folder: str) -> DataFrame:
    return roster.incident_review(Extracts(spark, folder))


def roster_lookup(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return roster.roster_lookup(Extracts(spark, folder), as_of)


def role_classification(spark: SparkSession, folder: str) -> DataFrame:
    return roster.role_classification(Extracts(spark, folder))


# ------------------------------------------------------------------ gold marts and reports
def gold_site_coverage(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.gold_site_coverage(Extracts(spark, folder), as_of)


def site_coverage_strict(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.site_coverage_strict(Extracts(spark, folder), as_of)


def gold_first_time_hazardous(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.gold_first_time_hazardous(Extracts(spark, folder), as_of)


def first_time_hazardous_by_plant(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.first_time_hazardous_by_plant(Extracts(spark, folder), as_of)


def verdict_counts(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.verdict_counts(Extracts(spark, folder), as_of)


def plant_most_blocked(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.plant_most_blocked(Extracts(spark, folder), as_of)


def expiring_clearances(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.expiring_clearances(Extracts(spark, folder), as_of)


def rarest_credentials(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.rarest_credentials(Extracts(spark, folder), as_of)


def expiring_workers_by_site(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.expiring_workers_by_site(Extracts(spark, folder), as_of)


def report_blocked(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.report_blocked(Extracts(spark, folder), as_of)


def report_supervision(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.report_supervision(Extracts(spark, folder), as_of)


def report_audit_ready(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.report_audit_ready(Extracts(spark, folder), as_of)


def report_transfers(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.report_transfers(Extracts(spark, folder), as_of)


def report_renewals(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.report_renewals(Extracts(spark, folder), as_of)


def daily_floor_briefing(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return marts.daily_floor_briefing(Extracts(spark, folder), as_of)


# ------------------------------------------------------------------ network readiness and access scope
def site_readiness(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return network.site_readiness(Extracts(spark, folder), as_of)


def coverage_depth(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return network.coverage_depth(Extracts(spark, folder), as_of)


def credential_opportunity(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return network.credential_opportunity(Extracts(spark, folder), as_of)


def opportunity_top_n(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return network.opportunity_top_n(Extracts(spark, folder), as_of)


def upcoming_training(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return network.upcoming_training(Extracts(spark, folder), as_of)


def training_seat_plan(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return seat_plan.training_seat_plan(Extracts(spark, folder), as_of)


def training_summary(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return network.training_summary(Extracts(spark, folder), as_of)


def program_rollup(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return network.program_rollup(Extracts(spark, folder), as_of)


def thin_cover_report(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return network.thin_cover_report(Extracts(spark, folder), as_of)


def viewer_scope_filter(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return network.viewer_scope_filter(Extracts(spark, folder), as_of)


def visible_location_filter(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return network.visible_location_filter(Extracts(spark, folder), as_of)


def principal_list(spark: SparkSession, folder: str) -> DataFrame:
    return network.principal_list(Extracts(spark, folder))


# ------------------------------------------------------------------ lapse risk
def lapse_features(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return lapse.lapse_features(Extracts(spark, folder), as_of)


def feature_impute(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return lapse.feature_impute(Extracts(spark, folder), as_of)


def gold_lapse_features_pair(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return lapse.gold_lapse_features_pair(Extracts(spark, folder), as_of)


def risk_phrases(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return lapse.risk_phrases(Extracts(spark, folder), as_of)


def renewal_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return lapse.renewal_behavior(Extracts(spark, folder))


def lapse_label(spark: SparkSession, folder: str) -> DataFrame:
    return lapse.lapse_label(Extracts(spark, folder))


def psi(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return lapse.psi(Extracts(spark, folder), as_of)


def drift_report(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return lapse.drift_report(Extracts(spark, folder), as_of)


def psi_quantile_edges(spark: SparkSession, folder: str) -> DataFrame:
    return lapse.psi_quantile_edges(Extracts(spark, folder))


def lapse_model_training(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return lapse_jobs.lapse_model_training(Extracts(spark, folder), seed)


def classifier_metrics(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return lapse_jobs.classifier_metrics(Extracts(spark, folder), seed)


def feature_importance(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return lapse_jobs.feature_importance(Extracts(spark, folder), seed)


def lapse_scoring_run(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return lapse_jobs.lapse_scoring_run(Extracts(spark, folder), as_of)


def value_explanation(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return lapse_jobs.value_explanation(Extracts(spark, folder), as_of)


def top_risk(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return lapse_jobs.top_risk(Extracts(spark, folder), as_of)


def factor_attribution(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return lapse_jobs.factor_attribution(Extracts(spark, folder), as_of)


def lapse_drivers_by_site(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return lapse_drivers.lapse_drivers_by_site(Extracts(spark, folder), as_of)


def drift_monitor_run(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return lapse_jobs.drift_monitor_run(Extracts(spark, folder), as_of)


# ------------------------------------------------------------------ crew plan
def crew_seats(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return crew.crew_seats(Extracts(spark, folder), as_of)


def crew_pool(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return crew.crew_pool(Extracts(spark, folder), as_of)


def crew_eligible(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return crew.crew_eligible(Extracts(spark, folder), as_of)


def crew_supervisors(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return crew.crew_supervisors(Extracts(spark, folder), as_of)


def crew_assign(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return crew.crew_assign(Extracts(spark, folder), as_of)


def crew_uncovered_reason(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return crew.crew_uncovered_reason(Extracts(spark, folder), as_of)


def nearest_substitute(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return crew.nearest_substitute(Extracts(spark, folder), as_of)


def crew_summary(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return crew.crew_summary(Extracts(spark, folder), as_of)


def crew_exclude(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return crew.crew_exclude(Extracts(spark, folder), as_of)


def crew_shortfall(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return staffing.crew_shortfall(Extracts(spark, folder), as_of)


def crew_plan_run(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return crew.crew_plan_run(Extracts(spark, folder), as_of)


# ------------------------------------------------------------------ streams
def schedule_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return streams.schedule_stream_ingest(spark, folder)


def schedule_lateness_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return streams.schedule_lateness_by_day(spark, folder)


def daily_hours_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.daily_hours_stream(spark, folder)


def clearance_alert_stream(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return streams.clearance_alert_stream(spark, folder, as_of)


# ------------------------------------------------------------------ silver tables, runs and sinks
def silver_schedule_history(spark: SparkSession, folder: str) -> DataFrame:
    return runs.silver_schedule_history(Extracts(spark, folder))


def silver_hr_employee(spark: SparkSession, folder: str) -> DataFrame:
    return runs.silver_hr_employee(Extracts(spark, folder))


def silver_employee_qualification(spark: SparkSession, folder: str) -> DataFrame:
    return runs.silver_employee_qualification(Extracts(spark, folder))


def silver_requirements(spark: SparkSession, folder: str) -> DataFrame:
    return runs.silver_requirements(Extracts(spark, folder))


def first_performance_ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return runs.first_performance_ledger_upsert(Extracts(spark, folder))


def holdings_backfill_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    return runs.holdings_backfill_if_absent(Extracts(spark, folder))


def constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    return runs.constraint_report(Extracts(spark, folder))


def forward_schedule_refresh(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return runs.forward_schedule_refresh(Extracts(spark, folder), as_of)


def credentialing_request_append(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return runs.credentialing_request_append(Extracts(spark, folder), as_of)


def credentialing_request_view(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return runs.credentialing_request_view(Extracts(spark, folder), as_of)


def renewal_csv_export(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return runs.renewal_csv_export(Extracts(spark, folder), as_of)


def clearance_daily_run(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return runs.clearance_daily_run(spark, folder, as_of)


# ------------------------------------------------------------------ learning obligations
def policy_assignment_expand(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return learning.policy_assignment_expand(Extracts(spark, folder), as_of)


def learning_cycle_run(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return learning.learning_cycle_run(Extracts(spark, folder), as_of)


# ------------------------------------------------------------------ questions
def question_intent_tag(spark: SparkSession, folder: str) -> DataFrame:
    return questions.question_intent_tag(Extracts(spark, folder))


def question_person_link(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return questions.question_person_link(x, x.raw("stored_question"))


# ------------------------------------------------------------------ cards
def credential_card(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return signoff.credential_card(Extracts(spark, folder), as_of)


def acknowledgment_live(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return signoff.acknowledgment_live(x, x.acknowledgments)


def missing_acknowledgment(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    x = Extracts(spark, folder)
    return signoff.missing_acknowledgment(x, x.acknowledgments, as_of)


def practical_overdue(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return compliance.practical_overdue(Extracts(spark, folder), as_of)


def acknowledgment_standing(spark: SparkSession, folder: str) -> DataFrame:
    return signoff.acknowledgment_standing(Extracts(spark, folder).raw("acknowledgment"))


def alert_response_apply(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_response_apply(Extracts(spark, folder))


def lapse_before_shift(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return foresight.lapse_before_shift(Extracts(spark, folder), as_of)


def cover_runout(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return foresight.cover_runout(Extracts(spark, folder), as_of)


# ------------------------------------------------------------------ glossary
def glossary(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return compliance.glossary(Extracts(spark, folder), as_of)


def terminology_list(spark: SparkSession, folder: str) -> DataFrame:
    return compliance.terminology_list(Extracts(spark, folder))


# ------------------------------------------------------------------ frequent questions
def regulated_expiring_soonest(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return corpus.regulated_expiring_soonest(Extracts(spark, folder), as_of)


def not_cleared_at_plant(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return corpus.not_cleared_at_plant(Extracts(spark, folder), as_of)


def out_of_scope_holdings(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return corpus.out_of_scope_holdings(Extracts(spark, folder), as_of)


def supervision_required_list(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return corpus.supervision_required_list(Extracts(spark, folder), as_of)


def audit_trail_not_cleared_at_plant(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return corpus.audit_trail_not_cleared_at_plant(Extracts(spark, folder), as_of)


def lapsed_certifications(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return corpus.lapsed_certifications(Extracts(spark, folder), as_of)


def due_within_30_days(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return corpus.due_within_30_days(Extracts(spark, folder), as_of)


def first_time_hazardous_list(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return corpus.first_time_hazardous_list(Extracts(spark, folder), as_of)


def credential_clearance_across_plants(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return corpus.credential_clearance_across_plants(Extracts(spark, folder), as_of)


def coverage_by_plant(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return corpus.coverage_by_plant(Extracts(spark, folder), as_of)


def not_cleared_and_why(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return corpus.not_cleared_and_why(Extracts(spark, folder), as_of)


def expired_holdings_by_name(spark: SparkSession, folder: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return corpus.expired_holdings_by_name(Extracts(spark, folder), as_of)
