"""Landing the typed tables: each ingest job's output is appended to its
table, partitioned by event date, keyed so that a rerun over the same input
appends nothing; unreadable pages go to a quarantine table.

Each table is its own Spark job writing Parquet; a failed task is retried
by Spark and the job commit publishes each file once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.operators import audit, capacity, gateway, runs, sessions, workspace
from opslens.operators.quality import split_required
from opslens.sinks.tables import append_table, read_typed, with_event_date
from opslens.sources.pages import read_table, split_readable

# Typed table: (builder over the landed tables, key columns).
TABLES: dict[str, tuple[Callable, list[str]]] = {
    "pipeline_runs": (lambda t, a: runs.ingest_datapipe_runs(t["api_pages"], as_of=a), ["RunId", "Status", "EndTime"]),
    "dataflow_runs": (lambda t, a: runs.ingest_dataflow_runs(t["api_pages"], as_of=a), ["RunId", "Status", "EndTime"]),
    "activity_runs": (lambda t, a: runs.ingest_activity_runs(t["api_pages"]), ["RunId", "ActivityName"]),
    "dataset_refreshes": (lambda t, a: runs.ingest_dataset_refreshes(t["api_pages"], as_of=a),
                          ["RefreshId", "Status", "EndTime"]),
    "spark_job_runs": (lambda t, a: runs.ingest_spark_job_runs(t["api_pages"], as_of=a),
                       ["RunId", "Status", "EndTimeUtc"]),
    "notebook_runs": (lambda t, a: runs.ingest_notebook_runs(t["api_pages"], as_of=a), ["RunId", "Status", "EndTimeUtc"]),
    "user_activity": (lambda t, a: audit.ingest_user_activity(t["api_pages"], as_of=a), ["ActivityId"]),
    "capacity_workloads": (lambda t, a: capacity.ingest_capacity_workloads(t["api_pages"]),
                           ["CapacityId", "TimeGenerated", "WorkloadName"]),
    "workspace_config": (lambda t, a: workspace.workspace_config(t["api_pages"]), ["WorkspaceId", "TimeGenerated"]),
    "permissions": (lambda t, a: workspace.permissions(t["api_pages"]), ["WorkspaceId", "TimeGenerated", "PrincipalId"]),
    "livy_sessions": (lambda t, a: sessions.ingest_livy_sessions(t["api_pages"], as_of=a),
                      ["SessionId", "State", "LastUpdatedTime"]),
    "resource_usage": (lambda t, a: sessions.ingest_resource_usage(t["api_pages"], as_of=a),
                       ["SessionId", "ApplicationId", "ResourceType", "ExecutorId", "TimeGenerated"]),
    "spark_logs": (lambda t, a: sessions.whole_logs(t["session_logs"]),
                   ["SessionId", "ApplicationId", "LogType", "SequenceNumber"]),
    "gateway_query_executions": (lambda t, a: gateway.gateway_query_executions(t["gateway_report_lines"]),
                                 ["Computer", "FilePath", "LineNo"]),
    "gateway_counters": (lambda t, a: gateway.gateway_counters(t["gateway_report_lines"]),
                         ["Computer", "FilePath", "LineNo"]),
    "gateway_events": (lambda t, a: gateway.gateway_events(t["gateway_event_log"]), ["Computer", "Channel", "RecordId"]),
}

SOURCES = ("api_pages", "session_logs", "gateway_report_lines", "gateway_event_log")


def land_tables(spark: SparkSession, root: str, out_root: str, *, as_of, tables=None) -> DataFrame:
    """Append every typed table (or the named ones) under ``out_root``; return rows per written table."""
    src = {name: read_table(spark, root, name) for name in SOURCES}
    names = list(tables or TABLES)
    schemas = {}
    for name in names:
        build, key = TABLES[name]
        df = build(src, as_of)
        schemas[name] = with_event_date(df).schema
        append_table(df, f"{out_root}/{name}", key=key, undated_at=as_of)
    _, quarantine = split_readable(src["api_pages"])
    quarantine = quarantine.withColumn("TimeGenerated", F.col("fetched_at")).drop("body")
    schemas["quarantine"] = with_event_date(quarantine).schema
    append_table(quarantine, f"{out_root}/quarantine", key=["page_id"])
    counts = [
        read_typed(spark, f"{out_root}/{name}", schemas[name]).agg(F.count(F.lit(1)).alias("Rows")).select(
            F.lit(name).alias("TableName"), "Rows"
        )
        for name in [*names, "quarantine"]
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def land_checked_records(spark: SparkSession, root: str, out_root: str, *, endpoint: str = "job_instances") -> DataFrame:
    """Write an endpoint's records that carry every required key, and a quarantine of the rest."""
    valid, quarantine = split_required(read_table(spark, root, "api_pages"), endpoint=endpoint)
    key = ["page_id", "Position"]
    append_table(valid.withColumn("TimeGenerated", F.col("fetched_at")), f"{out_root}/{endpoint}_valid", key=key)
    append_table(quarantine.withColumn("TimeGenerated", F.col("fetched_at")), f"{out_root}/{endpoint}_quarantine",
                 key=key)
    schema_v = with_event_date(valid.withColumn("TimeGenerated", F.col("fetched_at"))).schema
    schema_q = with_event_date(quarantine.withColumn("TimeGenerated", F.col("fetched_at"))).schema
    v = read_typed(spark, f"{out_root}/{endpoint}_valid", schema_v).agg(F.count(F.lit(1)).alias("Rows"))
    q = read_typed(spark, f"{out_root}/{endpoint}_quarantine", schema_q).agg(F.count(F.lit(1)).alias("Rows"))
    return v.select(F.lit("valid").alias("Part"), "Rows").unionByName(q.select(F.lit("quarantine").alias("Part"), "Rows"))
