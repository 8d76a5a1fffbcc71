"""Job entry points: each takes a session and the folder holding the landed
tables (``api_pages``, ``session_logs``, ``gateway_report_lines`` and
``gateway_event_log``, each stored as ``<name>.parquet``) and returns the
result DataFrame.

Keyword arguments override the reporting instant and windows. The library
never reads the wall clock, so a replay over the same tables gives the same
rows; ``DEFAULT_AS_OF`` is the instant used when none is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.operators import (
    access, audit, batching, capacity, coverage, dependencies, gateway, inventory, load, quality, runs, security, sessions, workspace,
)
from opslens.plans import cycle, reports
from opslens.sinks import delivery
from opslens.sinks.delivery import deliver_many, serialise
from opslens.sources import api, scopes
from opslens.sources.pages import read_table, split_readable
from opslens.streaming import incremental

DEFAULT_AS_OF = "2026-10-31T00:00:00Z"


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "session_logs")


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gateway_report_lines")


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gateway_event_log")


# ---------------------------------------------------------------- runs

def ingest_datapipe_runs(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=24, workspaces=()):
    return runs.ingest_datapipe_runs(pages(spark, root), as_of=as_of, lookback_hours=lookback_hours, workspaces=workspaces)


def ingest_dataflow_runs(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=24, workspaces=()):
    return runs.ingest_dataflow_runs(pages(spark, root), as_of=as_of, lookback_hours=lookback_hours, workspaces=workspaces)


def recent_runs(spark, root, as_of=DEFAULT_AS_OF, kind="pipeline", n=20):
    return runs.recent_runs(pages(spark, root), as_of=as_of, kind=kind, n=n)


def union_records(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=24):
    return runs.union_records(pages(spark, root), as_of=as_of, lookback_hours=lookback_hours)


def latest_run_status(spark, root):
    return runs.latest_run_status(pages(spark, root))


def run_health_by_workspace(spark, root):
    return runs.run_health_by_workspace(pages(spark, root))


def ingest_activity_runs(spark, root):
    return runs.ingest_activity_runs(pages(spark, root))


def ingest_dataset_refreshes(spark, root, as_of=DEFAULT_AS_OF, lookback_minutes=1440):
    return runs.ingest_dataset_refreshes(pages(spark, root), as_of=as_of, lookback_minutes=lookback_minutes)


def ingest_dataset_refresh_errors(spark, root, as_of=DEFAULT_AS_OF, lookback_minutes=1440):
    return runs.ingest_dataset_refresh_errors(pages(spark, root), as_of=as_of, lookback_minutes=lookback_minutes)


def ingest_dataset_metadata(spark, root):
    return runs.ingest_dataset_metadata(pages(spark, root))


def ingest_spark_job_runs(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=24):
    return runs.ingest_spark_job_runs(pages(spark, root), as_of=as_of, lookback_hours=lookback_hours)


def ingest_notebook_runs(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=24):
    return runs.ingest_notebook_runs(pages(spark, root), as_of=as_of, lookback_hours=lookback_hours)


def normalize_timestamps(spark, root):
    return runs.normalize_timestamps(pages(spark, root))


# ------------------------------------------------------------ capacity

def ingest_capacity_workloads(spark, root):
    return capacity.ingest_capacity_workloads(pages(spark, root))


def high_memory_workloads(spark, root, as_of=DEFAULT_AS_OF):
    return capacity.high_memory_workloads(pages(spark, root), as_of=as_of)


def enabled_workload_rows(spark, root, as_of=DEFAULT_AS_OF):
    return capacity.enabled_workload_rows(pages(spark, root), as_of=as_of)


def enabled_workloads(spark, root, as_of=DEFAULT_AS_OF):
    return capacity.enabled_workloads(pages(spark, root), as_of=as_of)


def enabled_workloads_approx(spark, root, as_of=DEFAULT_AS_OF):
    return capacity.enabled_workloads_approx(pages(spark, root), as_of=as_of)


def workload_state_counts(spark, root, as_of=DEFAULT_AS_OF):
    return capacity.workload_state_counts(pages(spark, root), as_of=as_of)


def capacities_with_workload(spark, root, as_of=DEFAULT_AS_OF, workload="Dataflows"):
    return capacity.capacities_with_workload(pages(spark, root), as_of=as_of, workload=workload)


def latest_workload_state(spark, root, as_of=DEFAULT_AS_OF, window="1 day"):
    return capacity.latest_workload_state(pages(spark, root), as_of=as_of, window=window)


def latest_high_memory(spark, root, as_of=DEFAULT_AS_OF):
    return capacity.latest_high_memory(pages(spark, root), as_of=as_of)


def recent_workloads(spark, root, as_of=DEFAULT_AS_OF, n=20):
    return capacity.recent_workloads(pages(spark, root), as_of=as_of, n=n)


def workload_history(spark, root, as_of=DEFAULT_AS_OF):
    return capacity.workload_history(pages(spark, root), as_of=as_of)


def capacity_vs_datapipe_runs(spark, root, as_of=DEFAULT_AS_OF):
    return capacity.capacity_vs_datapipe_runs(pages(spark, root), as_of=as_of)


# --------------------------------------------------------------- audit

def ingest_user_activity(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=24):
    return audit.ingest_user_activity(pages(spark, root), as_of=as_of, lookback_hours=lookback_hours)


def ingest_user_activity_wide(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=24):
    return audit.ingest_user_activity_wide(pages(spark, root), as_of=as_of, lookback_hours=lookback_hours)


def workspace_access_fallback(spark, root, as_of=DEFAULT_AS_OF, workspaces=()):
    return audit.workspace_access_fallback(pages(spark, root), as_of=as_of, workspaces=workspaces)


def activity_type_counts(spark, root, as_of=DEFAULT_AS_OF):
    return audit.activity_type_counts(pages(spark, root), as_of=as_of)


def user_activity_by_day(spark, root, as_of=DEFAULT_AS_OF):
    return audit.user_activity_by_day(pages(spark, root), as_of=as_of)


# ----------------------------------------------------------- workspace

def workspace_config(spark, root):
    return workspace.workspace_config(pages(spark, root))


def permissions(spark, root):
    return workspace.permissions(pages(spark, root))


def access_point_status(spark, root, as_of=DEFAULT_AS_OF):
    return workspace.access_point_status(pages(spark, root), as_of=as_of)


def config_history(spark, root, workspace_id=None):
    return workspace.config_history(pages(spark, root), workspace_id=workspace_id)


def access_point_workspaces(spark, root, as_of=DEFAULT_AS_OF):
    return workspace.access_point_workspaces(pages(spark, root), as_of=as_of)


def exposure_counts(spark, root, as_of=DEFAULT_AS_OF):
    return workspace.exposure_counts(pages(spark, root), as_of=as_of)


def alert_access_point_enabled(spark, root, as_of=DEFAULT_AS_OF, recent_minutes=60):
    return workspace.alert_access_point_enabled(pages(spark, root), as_of=as_of, recent_minutes=recent_minutes)


def alert_public_access(spark, root, as_of=DEFAULT_AS_OF, recent_minutes=60):
    return workspace.alert_public_access(pages(spark, root), as_of=as_of, recent_minutes=recent_minutes)


def alert_missing_label(spark, root, as_of=DEFAULT_AS_OF, recent_minutes=24 * 60):
    return workspace.alert_missing_label(pages(spark, root), as_of=as_of, recent_minutes=recent_minutes)


# ------------------------------------------------------------ sessions

def ingest_livy_sessions(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=24):
    return sessions.ingest_livy_sessions(pages(spark, root), as_of=as_of, lookback_hours=lookback_hours)


def ingest_resource_usage(spark, root, as_of=DEFAULT_AS_OF):
    return sessions.ingest_resource_usage(pages(spark, root), as_of=as_of)


def ingest_spark_applications(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=24, n=500):
    return sessions.ingest_spark_applications(pages(spark, root), as_of=as_of, lookback_hours=lookback_hours, n=n)


def ingest_spark_log_tail(spark, root, n=1000):
    return sessions.ingest_spark_log_tail(logs(spark, root), n=n)


def ingest_spark_app_metrics(spark, root, as_of=DEFAULT_AS_OF):
    return sessions.ingest_spark_app_metrics(pages(spark, root), as_of=as_of)


def ingest_spark_executor_metrics(spark, root, as_of=DEFAULT_AS_OF):
    return sessions.ingest_spark_executor_metrics(pages(spark, root), as_of=as_of)


def ingest_spark_job_metrics(spark, root, as_of=DEFAULT_AS_OF):
    return sessions.ingest_spark_job_metrics(pages(spark, root), as_of=as_of)


def spark_stage_metrics(spark, root, as_of=DEFAULT_AS_OF):
    return sessions.spark_stage_metrics(pages(spark, root), as_of=as_of)


def structured_logs(spark, root, n=1000):
    return sessions.structured_logs(logs(spark, root), n=n)


def active_session_resources(spark, root, as_of=DEFAULT_AS_OF):
    return sessions.active_session_resources(pages(spark, root), as_of=as_of)


def recent_app_drilldown(spark, root, as_of=DEFAULT_AS_OF):
    return sessions.recent_app_drilldown(pages(spark, root), logs(spark, root), as_of=as_of)


def failed_sessions(spark, root, as_of=DEFAULT_AS_OF):
    return sessions.failed_sessions(pages(spark, root), as_of=as_of)


def recent_sessions(spark, root, as_of=DEFAULT_AS_OF):
    return sessions.recent_sessions(pages(spark, root), as_of=as_of)


def session_state_counts(spark, root, as_of=DEFAULT_AS_OF):
    return sessions.session_state_counts(pages(spark, root), as_of=as_of)


def resource_totals(spark, root):
    return sessions.resource_totals(pages(spark, root))


def resource_by_session(spark, root, as_of=DEFAULT_AS_OF):
    return sessions.resource_by_session(pages(spark, root), as_of=as_of)


def bottleneck_summary(spark, root, as_of=DEFAULT_AS_OF, limit=0.8):
    return sessions.bottleneck_summary(pages(spark, root), as_of=as_of, limit=limit)


def utilisation_stats(spark, root, as_of=DEFAULT_AS_OF):
    return sessions.utilisation_stats(pages(spark, root), as_of=as_of)


# ----------------------------------------------------------- inventory

def lakehouse_inventory(spark, root, as_of=DEFAULT_AS_OF):
    return inventory.lakehouse_inventory(pages(spark, root), as_of=as_of)


def git_status(spark, root, as_of=DEFAULT_AS_OF):
    return inventory.git_status(pages(spark, root), as_of=as_of)


def git_changes(spark, root, as_of=DEFAULT_AS_OF):
    return inventory.git_changes(pages(spark, root), as_of=as_of)


def lineage_degrees(spark, root, as_of=DEFAULT_AS_OF):
    return inventory.lineage_degrees(pages(spark, root), as_of=as_of)


def lineage_edges(spark, root):
    return inventory.lineage_edges(pages(spark, root))


def semantic_models(spark, root, as_of=DEFAULT_AS_OF):
    return inventory.semantic_models(pages(spark, root), as_of=as_of)


def refresh_summary(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=24):
    return inventory.refresh_summary(pages(spark, root), as_of=as_of, lookback_hours=lookback_hours)


def realtime_inventory(spark, root, as_of=DEFAULT_AS_OF):
    return inventory.realtime_inventory(pages(spark, root), as_of=as_of)


def ml_inventory(spark, root, as_of=DEFAULT_AS_OF):
    return inventory.ml_inventory(pages(spark, root), as_of=as_of)


def mirroring_status(spark, root, as_of=DEFAULT_AS_OF):
    return inventory.mirroring_status(pages(spark, root), as_of=as_of)


def item_details(spark, root, as_of=DEFAULT_AS_OF, item_type=None):
    return inventory.item_details(pages(spark, root), as_of=as_of, item_type=item_type)


def workspace_inventory(spark, root, as_of=DEFAULT_AS_OF):
    return inventory.workspace_inventory(pages(spark, root), as_of=as_of)


def capacity_inventory(spark, root):
    return inventory.capacity_inventory(pages(spark, root))


# ------------------------------------------------------------- gateway

def gateway_query_executions(spark, root):
    return gateway.gateway_query_executions(lines(spark, root))


def gateway_query_starts(spark, root):
    return gateway.gateway_query_starts(lines(spark, root))


def gateway_counters(spark, root):
    return gateway.gateway_counters(lines(spark, root))


def gateway_events(spark, root):
    return gateway.gateway_events(events(spark, root))


def gateway_log_counts(spark, root, as_of=DEFAULT_AS_OF, window_minutes=60):
    return gateway.gateway_log_counts(lines(spark, root), as_of=as_of, window_minutes=window_minutes)


def gateway_severity_counts(spark, root, as_of=DEFAULT_AS_OF, window_minutes=60):
    return gateway.gateway_severity_counts(events(spark, root), as_of=as_of, window_minutes=window_minutes)


def gateway_query_performance(spark, root, as_of=DEFAULT_AS_OF, window_minutes=24 * 60):
    return gateway.gateway_query_performance(lines(spark, root), as_of=as_of, window_minutes=window_minutes)


def gateway_counter_pivot(spark, root, as_of=DEFAULT_AS_OF, window_minutes=24 * 60):
    return gateway.gateway_counter_pivot(lines(spark, root), as_of=as_of, window_minutes=window_minutes)


def gateway_top_errors(spark, root, as_of=DEFAULT_AS_OF, window_minutes=24 * 60, k=10):
    return gateway.gateway_top_errors(lines(spark, root), as_of=as_of, window_minutes=window_minutes, k=k)


def alert_failure_rate(spark, root):
    return gateway.alert_failure_rate(lines(spark, root))


def alert_slow_queries(spark, root):
    return gateway.alert_slow_queries(lines(spark, root))


def alert_service_errors(spark, root):
    return gateway.alert_service_errors(events(spark, root))


def alert_sustained_load(spark, root):
    return gateway.alert_sustained_load(lines(spark, root))


def alert_silent_gateway(spark, root, as_of=DEFAULT_AS_OF):
    return gateway.alert_silent_gateway(lines(spark, root), as_of=as_of)


# ------------------------------------------------------------ batching

def batch_by_count(spark, root, n=1000):
    return batching.batch_by_count(lines(spark, root), n=n)


def batch_by_bytes(spark, root, limit=950_000):
    return batching.batch_by_bytes(lines(spark, root), limit=limit)


def batch_isolate_oversize(spark, root, limit=1_000_000):
    return batching.batch_isolate_oversize(lines(spark, root), limit=limit)


def payload_size(spark, root):
    return batching.payload_size(lines(spark, root))


# ------------------------------------------------------------- quality

def check_required_fields(spark, root, endpoint="job_instances"):
    return quality.check_required_fields(pages(spark, root), endpoint=endpoint)


def check_identifiers(spark, root):
    return quality.check_identifiers(pages(spark, root))


def truncate_text(spark, root, n=1000):
    return quality.truncate_item_names(pages(spark, root), n=n)


def sanitize_columns(spark, root):
    return quality.sanitize_columns(pages(spark, root))


# ------------------------------------------------------------ coverage

def detect_native_monitoring(spark, root, as_of=DEFAULT_AS_OF):
    return coverage.detect_native_monitoring(pages(spark, root), as_of=as_of)


def coverage_recommendations(spark, root, as_of=DEFAULT_AS_OF):
    return coverage.coverage_recommendations(detect_native_monitoring(spark, root, as_of=as_of))


def collection_decisions(spark, root, as_of=DEFAULT_AS_OF, strategy="auto"):
    return coverage.collection_decisions(detect_native_monitoring(spark, root, as_of=as_of), strategy=strategy)


def strategy_comparison(spark, root, as_of=DEFAULT_AS_OF):
    return coverage.strategy_comparison(detect_native_monitoring(spark, root, as_of=as_of))


# -------------------------------------------------------------- scopes

def resolve_scopes(spark, root, workspaces=()):
    return scopes.resolve_scopes(pages(spark, root), workspaces=workspaces)


def audit_request_windows(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=24):
    return scopes.audit_request_windows(pages(spark, root), as_of=as_of, lookback_hours=lookback_hours)


# ------------------------------------------------------------ security

def alert_admin_notebook_egress(spark, root, as_of=DEFAULT_AS_OF):
    return security.alert_admin_notebook_egress(pages(spark, root), logs(spark, root), as_of=as_of)


# ------------------------------------------------- reports and cycles

def table_counts(spark, root, as_of=DEFAULT_AS_OF):
    tables = reports.typed_tables(pages(spark, root), logs(spark, root), lines(spark, root), events(spark, root),
                                  as_of=as_of)
    return reports.table_counts(tables)


def sample_rows(spark, root, endpoint="job_instances", n=10):
    return reports.sample_rows(pages(spark, root), endpoint=endpoint, n=n)


def apply_retention(spark, root, as_of=DEFAULT_AS_OF):
    return reports.apply_retention(pages(spark, root), as_of=as_of)


def conform_schema(spark, root, as_of=DEFAULT_AS_OF):
    return reports.conform_schema(pages(spark, root), logs(spark, root), as_of=as_of)


def schema_conformance(spark, root, as_of=DEFAULT_AS_OF):
    return reports.schema_conformance(pages(spark, root), logs(spark, root), as_of=as_of)


def run_cycle(spark, root, as_of=DEFAULT_AS_OF, bundle="full", strategy="auto", workspaces=(), target=None):
    """Write the bundle's tables under ``target`` (a new folder in shared storage by default) and count their rows."""
    tables = cycle.run_cycle(pages(spark, root), as_of=as_of, bundle=bundle, strategy=strategy, workspaces=workspaces)
    folder = target or cycle.new_bundle_folder(spark)
    return cycle.bundle_table_counts(cycle.store_bundle(tables, folder), bundle).withColumn(
        "Path", F.concat_ws("/", F.lit(folder), "TableName"))


def cycle_summary(spark, root, as_of=DEFAULT_AS_OF, bundle="comprehensive", strategy="auto", sender=None):
    tables = cycle.run_cycle(pages(spark, root), as_of=as_of, bundle=bundle, strategy=strategy)
    return cycle.cycle_summary(cycle.store_bundle(tables, cycle.new_bundle_folder(spark)), sender=sender)


def deliver(spark, root, as_of=DEFAULT_AS_OF, sender=None):
    """Deliver every typed table, packed per workspace, capacity or gateway machine; one receipt per batch."""
    tables = reports.typed_tables(pages(spark, root), logs(spark, root), lines(spark, root), events(spark, root),
                                  as_of=as_of, lookback_hours=None)
    scope = {name: next(c for c in ("WorkspaceId", "CapacityId", "Computer") if c in df.columns) for name, df in tables.items()}
    return deliver_many([serialise(df, table=name, shard_cols=[scope[name]]) for name, df in tables.items()],
                        sender=sender, backoff_seconds=0)


def delivery_summary(spark, root, as_of=DEFAULT_AS_OF, sender=None):
    return delivery.delivery_summary(deliver(spark, root, as_of=as_of, sender=sender))


def collect_and_deliver(spark, root, as_of=DEFAULT_AS_OF, sender=None):
    """One monitoring cycle: build the tables of runs, refreshes, audit events, workloads and sessions, and upload them."""
    tables = {
        "ingest_datapipe_runs": ingest_datapipe_runs(spark, root, as_of),
        "ingest_dataflow_runs": ingest_dataflow_runs(spark, root, as_of),
        "ingest_activity_runs": ingest_activity_runs(spark, root),
        "ingest_dataset_refreshes": ingest_dataset_refreshes(spark, root, as_of),
        "ingest_dataset_metadata": ingest_dataset_metadata(spark, root),
        "ingest_user_activity": ingest_user_activity(spark, root, as_of),
        "ingest_capacity_workloads": ingest_capacity_workloads(spark, root),
        "ingest_livy_sessions": ingest_livy_sessions(spark, root, as_of),
    }
    return cycle.collect_and_deliver(tables, sender=sender)


# ------------------------------------------------------------ streaming

def incremental_ingest(spark, root):
    return incremental.incremental_ingest(spark, f"{root.rstrip('/')}/api_pages.parquet")


# ---------------------------------------------------------- collection

def scan_api(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=24):
    return api.scan_api(pages(spark, root), as_of=as_of, lookback_hours=lookback_hours)


def fetch_children(spark, root):
    return api.fetch_children(pages(spark, root))


def quarantined_pages(spark, root):
    """Landed pages that cannot be read: not 200, or a body that is not JSON."""
    bad = split_readable(pages(spark, root))[1]
    return bad.select("page_id", "request_id", "endpoint", "workspace_id", "item_id", "parent_id", "page_no",
                      "fetched_at", "http_status", "Reason")


def failed_run_reasons(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=7 * 24):
    return runs.failed_run_reasons(pages(spark, root), as_of=as_of, lookback_hours=lookback_hours)


def session_log_errors(spark, root, as_of=DEFAULT_AS_OF, lookback_hours=24):
    return sessions.session_log_errors(logs(spark, root), as_of=as_of, lookback_hours=lookback_hours)


def stale_collections(spark, root, as_of=DEFAULT_AS_OF):
    return reports.stale_collections(pages(spark, root), as_of=as_of)


# ---------------------------------------------------------------- dependencies and load

def failure_impact(spark, root):
    return dependencies.failure_impact(pages(spark, root))


def stale_models(spark, root):
    return dependencies.stale_models(pages(spark, root))


def capacity_concurrency(spark, root):
    return load.capacity_concurrency(pages(spark, root))


def workload_change_impact(spark, root, hours=24):
    return load.workload_change_impact(pages(spark, root), hours=hours)


def slow_runs(spark, root, factor=3):
    return runs.slow_runs(pages(spark, root), factor=factor)


# ---------------------------------------------------------------- access and cost

def access_review(spark, root, as_of=DEFAULT_AS_OF, days=28):
    return access.access_review(pages(spark, root), as_of=as_of, days=days)


def access_changes(spark, root, as_of=DEFAULT_AS_OF):
    return access.access_changes(pages(spark, root), as_of=as_of)


def gateway_costly_queries(spark, root):
    return gateway.gateway_costly_queries(lines(spark, root))


def spark_core_hours(spark, root):
    return sessions.spark_core_hours(pages(spark, root))
