"""Arrival checks and housekeeping reports over the typed tables: row counts
per table, sample pages, retention, and conformance to declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.operators import audit, capacity, gateway, inventory, quality, runs, sessions, workspace
from opslens.functions.reference_sql import AS_OF
from opslens.functions.timefmt import as_timestamp
from opslens.sinks import tables as storage

WIDE_LOOKBACK_HOURS = 720


def typed_tables(pages: DataFrame, logs: DataFrame, lines: DataFrame, events: DataFrame, *, as_of,
                 lookback_hours: float | None = WIDE_LOOKBACK_HOURS) -> dict[str, DataFrame]:
    """The ingestion jobs' outputs, by job name, with every lookback set to ``lookback_hours`` (None: open)."""
    h = lookback_hours
    return {
        "ingest_datapipe_runs": runs.ingest_datapipe_runs(pages, as_of=as_of, lookback_hours=h),
        "ingest_dataflow_runs": runs.ingest_dataflow_runs(pages, as_of=as_of, lookback_hours=h),
        "ingest_activity_runs": runs.ingest_activity_runs(pages),
        "ingest_dataset_refreshes": runs.ingest_dataset_refreshes(pages, as_of=as_of, lookback_minutes=h and h * 60),
        "ingest_user_activity": audit.ingest_user_activity(pages, as_of=as_of, lookback_hours=h),
        "ingest_capacity_workloads": capacity.ingest_capacity_workloads(pages),
        "workspace_config": workspace.workspace_config(pages),
        "permissions": workspace.permissions(pages),
        "ingest_livy_sessions": sessions.ingest_livy_sessions(pages, as_of=as_of, lookback_hours=h),
        "ingest_resource_usage": sessions.ingest_resource_usage(pages, as_of=as_of),
        "ingest_spark_log_tail": sessions.ingest_spark_log_tail(logs),
        "gateway_query_executions": gateway.gateway_query_executions(lines),
        "gateway_query_starts": gateway.gateway_query_starts(lines),
        "gateway_counters": gateway.gateway_counters(lines),
        "gateway_events": gateway.gateway_events(events),
    }


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each typed table, as one union of global aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(name).alias("TableName"), "Rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_rows(pages: DataFrame, *, endpoint: str, n: int = 10) -> DataFrame:
    """Up to ``n`` landed 200 pages of one endpoint, to confirm arrival (which ones is not fixed)."""
    p = pages.filter((F.col("endpoint") == endpoint) & (F.col("http_status") == 200))
    return p.select("page_id", "request_id", "fetched_at").limit(n)


def retention_tables(pages: DataFrame, *, as_of) -> dict[str, DataFrame]:
    """Typed tables built from API pages, by retention table name."""
    return {
        "pipeline_runs": runs.ingest_datapipe_runs(pages, as_of=as_of, lookback_hours=None),
        "dataflow_runs": runs.ingest_dataflow_runs(pages, as_of=as_of, lookback_hours=None),
        "activity_runs": runs.ingest_activity_runs(pages),
        "dataset_refreshes": runs.ingest_dataset_refreshes(pages, as_of=as_of, lookback_minutes=None),
        "user_activity": audit.ingest_user_activity(pages, as_of=as_of, lookback_hours=None),
        "workspace_config": workspace.workspace_config(pages),
        "permissions": workspace.permissions(pages),
        "lineage": inventory.lineage_degrees(pages, as_of=as_of),
        "semantic_models": inventory.semantic_models(pages, as_of=as_of),
        "realtime_inventory": inventory.realtime_inventory(pages, as_of=as_of),
        "mirroring_status": inventory.mirroring_status(pages, as_of=as_of),
        "ml_inventory": inventory.ml_inventory(pages, as_of=as_of),
    }


def apply_retention(pages: DataFrame, *, as_of) -> DataFrame:
    """Write the typed tables and delete their expired dates; per table and date, its rows and whether it was kept."""
    return storage.apply_retention(storage.store_tables(retention_tables(pages, as_of=as_of)), as_of=as_of)


def _mapped_tables(pages: DataFrame, logs: DataFrame, as_of) -> dict[str, DataFrame]:
    """What the jobs produce for each declared destination table."""
    return {
        "PipelineRun": runs.ingest_datapipe_runs(pages, as_of=as_of, lookback_hours=None),
        "DataflowRun": runs.ingest_dataflow_runs(pages, as_of=as_of, lookback_hours=None),
        "PipelineActivityRun": runs.ingest_activity_runs(pages),
        "UserActivity": audit.ingest_user_activity(pages, as_of=as_of, lookback_hours=None),
        "DatasetRefresh": runs.ingest_dataset_refreshes(pages, as_of=as_of, lookback_minutes=None),
        "DatasetMetadata": runs.ingest_dataset_metadata(pages),
        "Permissions": workspace.permissions(pages),
        "SparkLivySession": sessions.ingest_livy_sessions(pages, as_of=as_of, lookback_hours=None),
        "SparkLogs": sessions.structured_logs(logs),
        "SparkResourceUsage": sessions.ingest_resource_usage(pages, as_of=as_of),
    }


def conform_schema(pages: DataFrame, logs: DataFrame, *, as_of) -> DataFrame:
    """Every mapped record, cast to its declared destination table (see ``quality.conformed_records``)."""
    return quality.conformed_records(_mapped_tables(pages, logs, as_of))


def schema_conformance(pages: DataFrame, logs: DataFrame, *, as_of) -> DataFrame:
    """Per declared table and column: present, missing or extra, and the casts that failed."""
    return quality.conform_report(_mapped_tables(pages, logs, as_of))


# ----------------------------------------------------------- reference SQL
# DuckDB statement of the table counts, composed from the tables' own
# statements with every lookback widened to 720 hours.

def _widened(sql: str) -> str:
    return sql.replace("INTERVAL 24 HOURS", "INTERVAL 720 HOURS").replace("INTERVAL 1440 MINUTES", "INTERVAL 43200 MINUTES")


def _table_counts_sql() -> str:
    parts = {
        "ingest_datapipe_runs": _widened(runs.INGEST_DATAPIPE_RUNS_SQL),
        "ingest_dataflow_runs": _widened(runs.INGEST_DATAFLOW_RUNS_SQL),
        "ingest_activity_runs": runs.INGEST_ACTIVITY_RUNS_SQL,
        "ingest_dataset_refreshes": _widened(runs.INGEST_DATASET_REFRESHES_SQL),
        "ingest_user_activity": _widened(audit.INGEST_USER_ACTIVITY_SQL),
        "ingest_capacity_workloads": capacity.INGEST_CAPACITY_WORKLOADS_SQL,
        "workspace_config": workspace.WORKSPACE_CONFIG_SQL,
        "permissions": workspace.PERMISSIONS_SQL,
        "ingest_livy_sessions": _widened(sessions.INGEST_LIVY_SESSIONS_SQL),
        "ingest_resource_usage": sessions.INGEST_RESOURCE_USAGE_SQL,
        "ingest_spark_log_tail": sessions.INGEST_SPARK_LOG_TAIL_SQL,
        "gateway_query_executions": gateway.GATEWAY_QUERY_EXECUTIONS_SQL,
        "gateway_query_starts": gateway.GATEWAY_QUERY_STARTS_SQL,
        "gateway_counters": gateway.GATEWAY_COUNTERS_SQL,
        "gateway_events": gateway.GATEWAY_EVENTS_SQL,
    }
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS TableName, count(*) AS Rows FROM ({sql})" for name, sql in parts.items())


TABLE_COUNTS_SQL = _table_counts_sql()

def _retention_sql() -> str:
    def no_lookback(sql: str) -> str:
        return sql.replace(f"AND StartTime >= {AS_OF} - INTERVAL 24 HOURS", "")

    tables = {
        "pipeline_runs": (no_lookback(runs.INGEST_DATAPIPE_RUNS_SQL), 30),
        "dataflow_runs": (no_lookback(runs.INGEST_DATAFLOW_RUNS_SQL), 30),
        "activity_runs": (runs.INGEST_ACTIVITY_RUNS_SQL, 30),
        "dataset_refreshes": (runs.INGEST_DATASET_REFRESHES_SQL.replace(
            f"coalesce(EndTime, StartTime) >= {AS_OF} - INTERVAL 1440 MINUTES\n      AND ", ""), 30),
        "user_activity": (_widened(audit.INGEST_USER_ACTIVITY_SQL), 30),
        "workspace_config": (workspace.WORKSPACE_CONFIG_SQL, 30),
        "permissions": (workspace.PERMISSIONS_SQL, 90),
        "lineage": (inventory.LINEAGE_DEGREES_SQL, 90),
        "semantic_models": (inventory.SEMANTIC_MODELS_SQL, 60),
        "realtime_inventory": (inventory.REALTIME_INVENTORY_SQL, 60),
        "mirroring_status": (inventory.MIRRORING_STATUS_SQL, 60),
        "ml_inventory": (inventory.ML_INVENTORY_SQL, 60),
    }
    parts = [
        f"""SELECT '{name}' AS "Table", CAST(TimeGenerated AS DATE) AS EventDate, count(*) AS Rows,
               CAST(TimeGenerated AS DATE) IS NULL OR CAST(TimeGenerated AS DATE) >= CAST({AS_OF} AS DATE) - {days} AS Kept
        FROM ({sql}) GROUP BY 2"""
        for name, (sql, days) in tables.items()
    ]
    return "\nUNION ALL\n".join(parts)


APPLY_RETENTION_SQL = _retention_sql()

QUARANTINED_PAGES_SQL = """
SELECT page_id, request_id, endpoint, workspace_id, item_id, parent_id, page_no,
       timezone('UTC', fetched_at) AS fetched_at, http_status,
       CASE WHEN http_status <> 200 THEN 'http_' || CAST(http_status AS VARCHAR) ELSE 'unreadable_body' END AS Reason
FROM api_pages WHERE http_status <> 200 OR body IS NULL OR NOT json_valid(body)
"""


def stale_collections(pages: DataFrame, *, as_of, factor: float = 2.0) -> DataFrame:
    """Collection scopes that have gone quiet: the latest successful call is older than
    ``factor`` times the scope's own mean interval between calls.

    A scope is (endpoint, workspace, item, parent). Only scopes with at least
    two successful calls have a cadence; calls are counted once per request.
    """
    hi = as_timestamp(as_of)
    ok = pages.filter((F.col("http_status") == 200) & (F.col("fetched_at") <= hi))
    calls = ok.groupBy("endpoint", "workspace_id", "item_id", "parent_id", "request_id").agg(
        F.max("fetched_at").alias("_at")
    )
    per = calls.groupBy("endpoint", "workspace_id", "item_id", "parent_id").agg(
        F.count(F.lit(1)).alias("Calls"), F.min("_at").alias("FirstCall"), F.max("_at").alias("LastCall")
    ).filter(F.col("Calls") >= 2)
    span = F.unix_micros("LastCall") - F.unix_micros("FirstCall")
    mean_minutes = span / (F.col("Calls") - 1) / F.lit(60_000_000)
    silent_minutes = (F.unix_micros(hi) - F.unix_micros("LastCall")) / F.lit(60_000_000)
    out = per.select(
        F.col("endpoint").alias("Endpoint"), F.col("workspace_id").alias("WorkspaceId"), F.col("item_id").alias("ItemId"),
        F.col("parent_id").alias("ParentId"), "Calls", "LastCall",
        mean_minutes.alias("MeanIntervalMinutes"), silent_minutes.alias("SilentMinutes"),
    )
    return out.filter(F.col("SilentMinutes") > F.col("MeanIntervalMinutes") * factor)


STALE_COLLECTIONS_SQL = f"""
WITH calls AS (
    SELECT endpoint, workspace_id, item_id, parent_id, request_id, max(timezone('UTC', fetched_at)) AS at_time
    FROM api_pages WHERE http_status = 200 AND timezone('UTC', fetched_at) <= {AS_OF} GROUP BY ALL
),
per AS (
    SELECT endpoint, workspace_id, item_id, parent_id, count(*) AS Calls, min(at_time) AS FirstCall, max(at_time) AS LastCall
    FROM calls GROUP BY ALL HAVING count(*) >= 2
),
m AS (
    SELECT *, (epoch_us(LastCall) - epoch_us(FirstCall)) / (Calls - 1) / 60000000.0 AS MeanIntervalMinutes,
           (epoch_us({AS_OF}) - epoch_us(LastCall)) / 60000000.0 AS SilentMinutes
    FROM per
)
SELECT endpoint AS Endpoint, workspace_id AS WorkspaceId, item_id AS ItemId, parent_id AS ParentId, Calls, LastCall,
       MeanIntervalMinutes, SilentMinutes
FROM m WHERE SilentMinutes > MeanIntervalMinutes * 2
"""
