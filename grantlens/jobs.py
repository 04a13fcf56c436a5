"""Runnable jobs: each reads the four tables under ``location`` and returns a result.

Every function here has the signature ``(spark, location) -> DataFrame`` and applies the
default policy (as-of day 2026-09-01, 180 dormant days, IT Ops exempt, role threshold
0.70).  Operators with other parameters are in :mod:`grantlens.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators import (
    audits, breakdowns, history, holders, identity, integrity, report, roles, summary, synth)
from grantlens.plans import bundles, cleanup, consolidation, dependencies, ingest, review, synthesize, upsert
from grantlens.plans.publish import default_target, publish
from grantlens.sources import sql, tables, writers
from grantlens.sources.tables import load_tables
from grantlens.streaming import runs


def _t(spark: SparkSession, location: str):
    return load_tables(spark, location)


def access_detail(spark: SparkSession, location: str) -> DataFrame:
    return audits.access_detail(_t(spark, location))


def leaver_access(spark: SparkSession, location: str) -> DataFrame:
    return audits.leaver_access(_t(spark, location))


def dormant_access(spark: SparkSession, location: str) -> DataFrame:
    return audits.dormant_access(_t(spark, location))


def unused_applications(spark: SparkSession, location: str) -> DataFrame:
    return audits.unused_applications(_t(spark, location))


def mover_access(spark: SparkSession, location: str) -> DataFrame:
    return audits.mover_access(_t(spark, location))


def entitlements_per_application(spark: SparkSession, location: str) -> DataFrame:
    return audits.entitlements_per_application(_t(spark, location))


def leaver_access_after_leave(spark: SparkSession, location: str) -> DataFrame:
    return audits.leaver_access_after_leave(_t(spark, location))


def never_used_access(spark: SparkSession, location: str) -> DataFrame:
    return audits.never_used_access(_t(spark, location))


def employees_without_access(spark: SparkSession, location: str) -> DataFrame:
    return audits.employees_without_access(_t(spark, location))


def total_employees(spark: SparkSession, location: str) -> DataFrame:
    return summary.total_employees(_t(spark, location))


def active_employees(spark: SparkSession, location: str) -> DataFrame:
    return summary.active_employees(_t(spark, location))


def leavers_with_access(spark: SparkSession, location: str) -> DataFrame:
    return summary.leavers_with_access(_t(spark, location))


def dormant_assignments(spark: SparkSession, location: str) -> DataFrame:
    return summary.dormant_assignments(_t(spark, location))


def unused_application_count(spark: SparkSession, location: str) -> DataFrame:
    return summary.unused_application_count(_t(spark, location))


def mover_issue_count(spark: SparkSession, location: str) -> DataFrame:
    return summary.mover_issue_count(_t(spark, location))


def risk_summary(spark: SparkSession, location: str) -> DataFrame:
    return summary.risk_summary(_t(spark, location))


def dormant_threshold_sweep(spark: SparkSession, location: str) -> DataFrame:
    return summary.dormant_threshold_sweep(_t(spark, location))


def active_holdings(spark: SparkSession, location: str) -> DataFrame:
    return roles.active_holdings(_t(spark, location))


def department_headcount(spark: SparkSession, location: str) -> DataFrame:
    return roles.department_headcount(_t(spark, location))


def entitlement_coverage(spark: SparkSession, location: str) -> DataFrame:
    return roles.entitlement_coverage(_t(spark, location))


def qualifying_entitlements(spark: SparkSession, location: str) -> DataFrame:
    return roles.qualifying_entitlements(_t(spark, location))


def role_definitions(spark: SparkSession, location: str) -> DataFrame:
    return roles.role_definitions(_t(spark, location))


def role_coverage(spark: SparkSession, location: str) -> DataFrame:
    return roles.role_coverage(_t(spark, location))


def mine_roles(spark: SparkSession, location: str) -> DataFrame:
    return roles.mine_roles(_t(spark, location))


def role_gap_analysis(spark: SparkSession, location: str) -> DataFrame:
    return roles.role_gap_analysis(_t(spark, location))


def role_excess_access(spark: SparkSession, location: str) -> DataFrame:
    return roles.role_excess_access(_t(spark, location))


def role_threshold_sweep(spark: SparkSession, location: str) -> DataFrame:
    return roles.role_threshold_sweep(_t(spark, location))


def department_risk_summary(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.department_risk_summary(_t(spark, location))


def application_risk_summary(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.application_risk_summary(_t(spark, location))


def employee_access_profile(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.employee_access_profile(_t(spark, location))


def mover_access_by_department_pair(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.mover_access_by_department_pair(_t(spark, location))


def approx_entitlement_coverage(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.approx_entitlement_coverage(_t(spark, location))


def approx_active_users_per_application(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.approx_active_users_per_application(_t(spark, location))


def null_violations(spark: SparkSession, location: str) -> DataFrame:
    return integrity.null_violations(_t(spark, location))


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    return integrity.duplicate_keys(_t(spark, location))


def orphan_rows(spark: SparkSession, location: str) -> DataFrame:
    return integrity.orphan_rows(_t(spark, location))


def date_parse_failures(spark: SparkSession, location: str) -> DataFrame:
    return integrity.date_parse_failures(_t(spark, location))


def status_domain_violations(spark: SparkSession, location: str) -> DataFrame:
    return integrity.status_domain_violations(_t(spark, location))


def entitlement_name_collisions(spark: SparkSession, location: str) -> DataFrame:
    return integrity.entitlement_name_collisions(_t(spark, location))


def assignment_date_anomalies(spark: SparkSession, location: str) -> DataFrame:
    return integrity.assignment_date_anomalies(_t(spark, location))


def consolidate_assignments(spark: SparkSession, location: str) -> DataFrame:
    return consolidation.consolidate_assignments(spark, location)


def revocation_worklist(spark: SparkSession, location: str) -> DataFrame:
    return consolidation.write_revocation_worklist(spark, location)


def report_summary(spark: SparkSession, location: str) -> DataFrame:
    return report.report_summary(_t(spark, location))


def report_leavers(spark: SparkSession, location: str) -> DataFrame:
    return report.report_leavers(_t(spark, location))


def report_unused_access(spark: SparkSession, location: str) -> DataFrame:
    return report.report_unused_access(_t(spark, location))


def report_cleanup_candidates(spark: SparkSession, location: str) -> DataFrame:
    return report.report_cleanup_candidates(_t(spark, location))


def report_mover_issues(spark: SparkSession, location: str) -> DataFrame:
    return report.report_mover_issues(_t(spark, location))


def report_business_roles(spark: SparkSession, location: str) -> DataFrame:
    return report.report_business_roles(_t(spark, location))


def report_column_widths(spark: SparkSession, location: str) -> DataFrame:
    return report.report_column_widths(_t(spark, location))


def run_audit_queries(spark: SparkSession, location: str) -> DataFrame:
    return review.run_audit_queries(spark, location)


def access_review_report(spark: SparkSession, location: str) -> DataFrame:
    return review.access_review_report(spark, location)


def load_employees(spark: SparkSession, location: str) -> DataFrame:
    return tables.load_employees(spark, location)


def load_applications(spark: SparkSession, location: str) -> DataFrame:
    return tables.load_applications(spark, location)


def load_entitlements(spark: SparkSession, location: str) -> DataFrame:
    return tables.load_entitlements(spark, location)


def load_access_assignments(spark: SparkSession, location: str) -> DataFrame:
    return tables.load_access_assignments(spark, location)


def write_tables(spark: SparkSession, location: str) -> DataFrame:
    """Copy the loaded tables to the default published folder for ``location``."""
    target = default_target(spark, location, "tables")
    return writers.write_tables(spark, load_tables(spark, location), target, source=location)


def ingest_access_tables(spark: SparkSession, location: str) -> DataFrame:
    return ingest.ingest_access_tables(spark, location)


# An audit a reviewer might type: leavers still holding access, per department.
SAMPLE_AUDIT_SQL = """
SELECT e.department, COUNT(DISTINCT e.employee_id) AS leavers, COUNT(*) AS assignment_rows
FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id
WHERE e.status = :status
GROUP BY e.department
"""


def run_sql(spark: SparkSession, location: str) -> DataFrame:
    return sql.run_sql(spark, load_tables(spark, location), SAMPLE_AUDIT_SQL, {"status": "leaver"})


def stream_leaver_access(spark: SparkSession, location: str) -> DataFrame:
    return runs.stream_leaver_access(spark, location)


def stream_dormant_access(spark: SparkSession, location: str) -> DataFrame:
    return runs.stream_dormant_access(spark, location)


def stream_mover_access(spark: SparkSession, location: str) -> DataFrame:
    return runs.stream_mover_access(spark, location)


def stream_risk_counts(spark: SparkSession, location: str) -> DataFrame:
    return runs.stream_risk_counts(spark, location)


def stream_entitlement_coverage(spark: SparkSession, location: str) -> DataFrame:
    return runs.stream_entitlement_coverage(spark, location)


def stream_assignment_ingest(spark: SparkSession, location: str) -> DataFrame:
    return runs.stream_assignment_ingest(spark, location)


def synth_employees(spark: SparkSession, location: str) -> DataFrame:
    employees = tables.load_employees(spark, location)
    return synth.synth_employees(employees, synthesize.size_like(employees))


def synth_applications(spark: SparkSession, location: str) -> DataFrame:
    return synth.synth_applications(tables.load_applications(spark, location),
                                    tables.load_employees(spark, location))


def synth_entitlements(spark: SparkSession, location: str) -> DataFrame:
    return synth.synth_entitlements(synth_applications(spark, location))


def synth_assignments(spark: SparkSession, location: str) -> DataFrame:
    employees = tables.load_employees(spark, location)
    generated = synth.synthesize(employees, tables.load_applications(spark, location),
                                 synthesize.size_like(employees))
    return generated["access_assignments"]


def synthesize_access_tables(spark: SparkSession, location: str) -> DataFrame:
    return synthesize.synthesize_access_tables(spark, location)


def upsert_assignments_incremental(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the assignment files under ``location`` that came since the last run into the
    consolidated table published for it."""
    table = default_target(spark, location, "consolidated_incremental")
    return upsert.upsert_new_files(spark, table, tables.table_path(location, "access_assignments", spark=spark))


def orphan_account_access(spark: SparkSession, location: str) -> DataFrame:
    return audits.orphan_account_access(_t(spark, location))


def retired_application_access(spark: SparkSession, location: str) -> DataFrame:
    return audits.retired_application_access(_t(spark, location))


def employee_access_history(spark: SparkSession, location: str) -> DataFrame:
    return history.employee_access_history(_t(spark, location), tables.load_assignment_deliveries(spark, location))


def access_risk_trend(spark: SparkSession, location: str) -> DataFrame:
    return history.access_risk_trend(tables.load_employees(spark, location),
                                     tables.load_assignment_deliveries(spark, location))


def role_similarity(spark: SparkSession, location: str) -> DataFrame:
    return roles.role_similarity(_t(spark, location))


def access_cleanup(spark: SparkSession, location: str) -> DataFrame:
    return cleanup.access_cleanup(spark, location)


def adopt_business_roles(spark: SparkSession, location: str) -> DataFrame:
    return cleanup.adopt_business_roles(spark, location)


def mine_access_bundles(spark: SparkSession, location: str) -> DataFrame:
    return bundles.mine_access_bundles(spark, location)


def access_state_history(spark: SparkSession, location: str) -> DataFrame:
    """Write the validity periods of every grant as a table, and return it."""
    periods = history.access_state_history(tables.load_assignment_deliveries(spark, location))
    return publish(spark, periods, default_target(spark, location, "access_state_history"))


def review_finding_changes(spark: SparkSession, location: str) -> DataFrame:
    return history.review_finding_changes(_t(spark, location), tables.load_assignment_deliveries(spark, location))


def stream_dormancy_alerts(spark: SparkSession, location: str) -> DataFrame:
    return runs.stream_dormancy_alerts(spark, location)


def cover_access_with_roles(spark: SparkSession, location: str) -> DataFrame:
    return bundles.cover_access_with_roles(spark, location)


def discover_keys_and_dependencies(spark: SparkSession, location: str) -> DataFrame:
    return dependencies.discover_keys_and_dependencies(spark, location)


def same_person_accounts(spark: SparkSession, location: str) -> DataFrame:
    return identity.same_person_accounts(_t(spark, location))


def holder_count_cube(spark: SparkSession, location: str) -> DataFrame:
    """Write the summary of access profiles, and return the counts derived from it."""
    profiles = publish(spark, holders.access_profiles(_t(spark, location)), default_target(spark, location, "access_profiles"))
    return holders.holder_count_cube(profiles)
