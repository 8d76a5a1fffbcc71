"""Streams equal batches across micro-batches, restarts and late rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import LINE_SCHEMA, ts
from compare import rows_of_spark
from opslens.operators import gateway
from opslens.sources.pages import read_table
from opslens.streaming import alerts, incremental


def _write_in_parts(df, folder, order_col, parts, start=0):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, one file per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{start + i:03d}")
        )
    return [os.path.join(folder, f"part{start + i:03d}") for i in range(1, parts + 1)]


def _flatten_into(src_dirs, dest):
    os.makedirs(dest, exist_ok=True)
    for d in src_dirs:
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(dest, f"{os.path.basename(d)}-{name}"))


def test_incremental_ingest_survives_restart_and_equals_batch(spark, root_small, scratch_dir):
    pages = read_table(spark, root_small, "api_pages").filter(F.col("endpoint") == "job_instances")
    staged = os.path.join(scratch_dir, "staged")
    inbox = os.path.join(scratch_dir, "inbox")
    parts = _write_in_parts(pages, staged, "fetched_at", 6)
    table = os.path.join(scratch_dir, "runs")
    checkpoint = os.path.join(scratch_dir, "checkpoint")

    _flatten_into(parts[:3], inbox)
    schema = pages.schema
    stream = incremental.page_stream(spark, inbox, schema=schema, max_files_per_trigger=1)
    incremental.start_incremental_ingest(stream, table_path=table, checkpoint_path=checkpoint).awaitTermination()

    _flatten_into(parts[3:], inbox)
    for _ in range(2):
        stream = incremental.page_stream(spark, inbox, schema=schema, max_files_per_trigger=2)
        incremental.start_incremental_ingest(stream, table_path=table, checkpoint_path=checkpoint).awaitTermination()

    got = incremental.read_run_table(spark, table)
    want = incremental.run_versions(pages)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_pages_that_arrive_in_any_order_give_the_batch_result(spark, root_small, scratch_dir):
    pages = read_table(spark, root_small, "api_pages").filter(F.col("endpoint") == "job_instances")
    parts = _write_in_parts(pages, os.path.join(scratch_dir, "staged"), "fetched_at", 4)
    table, checkpoint, inbox = (os.path.join(scratch_dir, n) for n in ("runs", "checkpoint", "inbox"))
    for part in (parts[3], parts[1], parts[0], parts[2]):  # the latest pages first
        _flatten_into([part], inbox)
        stream = incremental.page_stream(spark, inbox, schema=pages.schema)
        incremental.start_incremental_ingest(stream, table_path=table, checkpoint_path=checkpoint).awaitTermination()
    assert rows_of_spark(incremental.read_run_table(spark, table)) == rows_of_spark(incremental.run_versions(pages))


def _line_stream(spark, root_small, scratch_dir):
    lines = read_table(spark, root_small, "gateway_report_lines")
    # A made-up line far in the future closes every real window in the stream.
    closer = spark.createDataFrame(
        [("gwz", "D:/gw/Report/QueryExecutionReport_20270101_00.csv", 1,
          "qz,gwz,src,DirectQuery,1,1,true,,2027-01-01T00:00:00Z", ts("2027-01-01T00:00:00Z"))],
        LINE_SCHEMA,
    )
    parts = _write_in_parts(lines.unionByName(closer), os.path.join(scratch_dir, "lines"), "collected_at", 5)
    inbox = os.path.join(scratch_dir, "inbox")
    _flatten_into(parts, inbox)
    return lines, spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(inbox)


def test_execution_and_slow_query_streams_equal_batch(spark, root_small, scratch_dir):
    lines, stream = _line_stream(spark, root_small, scratch_dir)
    out_rows = os.path.join(scratch_dir, "executions")
    q = alerts.write_append(alerts.execution_stream(stream), path=out_rows, checkpoint_path=os.path.join(scratch_dir, "cp1"))
    q.awaitTermination()
    got = spark.read.parquet(out_rows).filter(F.col("GatewayObjectId") != "gwz")
    assert rows_of_spark(got) == rows_of_spark(gateway.gateway_query_executions(lines))

    _, stream = _line_stream(spark, root_small, os.path.join(scratch_dir, "again"))
    out_slow = os.path.join(scratch_dir, "slow")
    q = alerts.write_append(alerts.slow_query_stream(stream), path=out_slow, checkpoint_path=os.path.join(scratch_dir, "cp2"))
    q.awaitTermination()
    assert rows_of_spark(spark.read.parquet(out_slow)) == rows_of_spark(gateway.alert_slow_queries(lines))


def test_failure_rate_stream_equals_batch_with_late_rows(spark, root_small, scratch_dir):
    lines = read_table(spark, root_small, "gateway_report_lines")
    # A made-up line far in the future closes every real window in the stream.
    closer = spark.createDataFrame(
        [("gwz", "D:/gw/Report/QueryExecutionReport_20270101_00.csv", 1,
          "qz,gwz,src,DirectQuery,1,1,true,,2027-01-01T00:00:00Z", ts("2027-01-01T00:00:00Z"))],
        LINE_SCHEMA,
    )
    staged = os.path.join(scratch_dir, "lines")
    parts = _write_in_parts(lines.unionByName(closer), staged, "collected_at", 5)
    inbox = os.path.join(scratch_dir, "inbox")
    _flatten_into(parts, inbox)
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    out = os.path.join(scratch_dir, "alerts")
    q = alerts.write_append(alerts.failure_rate_stream(stream), path=out, checkpoint_path=os.path.join(scratch_dir, "cp"))
    q.awaitTermination()
    got = spark.read.parquet(out).filter(F.col("WindowStart") < F.lit(dt.datetime(2026, 12, 1)))
    want = gateway.alert_failure_rate(lines)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_access_point_alert_per_micro_batch_equals_batch(spark, root_small, scratch_dir):
    from opslens.operators import workspace
    from opslens.sources.pages import read_table as read

    as_of = "2026-10-31T00:00:00Z"
    config = workspace.workspace_config(read(spark, root_small, "api_pages"))
    stored = os.path.join(scratch_dir, "config")
    config.write.parquet(stored)
    parts = _write_in_parts(config, os.path.join(scratch_dir, "staged"), "TimeGenerated", 4)
    inbox = os.path.join(scratch_dir, "inbox")
    _flatten_into(parts, inbox)
    got = []

    def sink(df, batch_id):
        got.extend(tuple(r) for r in df.collect())

    run = alerts.access_point_alerts_per_batch(lambda: spark.read.parquet(stored), sink, as_of=as_of,
                                               recent_minutes=24 * 60)
    stream = spark.readStream.schema(config.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    q = stream.writeStream.foreachBatch(run).option("checkpointLocation", os.path.join(scratch_dir, "cp")).trigger(
        availableNow=True).start()
    q.awaitTermination()
    want = workspace.alert_access_point_enabled(read(spark, root_small, "api_pages"), as_of=as_of, recent_minutes=24 * 60)
    assert sorted(got) == sorted(tuple(r) for r in want.collect())


def test_silent_gateway_per_batch_closes_gaps_like_batch(spark, root_small, scratch_dir):
    lines = read_table(spark, root_small, "gateway_report_lines")
    ex = gateway.gateway_query_executions(lines)
    stored = os.path.join(scratch_dir, "executions")
    ex.write.parquet(stored)
    got = []

    def sink(df, batch_id):
        got.extend(tuple(r) for r in df.collect())

    run = alerts.silent_gateway_per_batch(lambda: spark.read.parquet(stored), sink)
    run(ex, 0)
    newest = ex.agg(F.max("TimeGenerated")).first()[0]
    want = gateway.silent_periods(ex, as_of=newest).filter(F.col("SilentTo").isNotNull())
    assert sorted(got) == sorted(tuple(r) for r in want.collect()) and got


def test_service_error_stream_counts_each_event_once(spark, root_small, scratch_dir):
    events = read_table(spark, root_small, "gateway_event_log")
    parts = _write_in_parts(events, os.path.join(scratch_dir, "events"), "collected_at", 4)
    inbox = os.path.join(scratch_dir, "inbox")
    _flatten_into(parts, inbox)
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    out = os.path.join(scratch_dir, "errors")
    alerts.write_append(alerts.service_error_stream(stream), path=out,
                        checkpoint_path=os.path.join(scratch_dir, "cp")).awaitTermination()
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(gateway.alert_service_errors(events))


def test_public_access_stream_equals_batch_filter(spark, root_small, scratch_dir):
    from opslens.operators import workspace

    config = workspace.workspace_config(read_table(spark, root_small, "api_pages"))
    parts = _write_in_parts(config, os.path.join(scratch_dir, "config"), "TimeGenerated", 3)
    inbox = os.path.join(scratch_dir, "inbox")
    _flatten_into(parts, inbox)
    stream = spark.readStream.schema(config.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    out = os.path.join(scratch_dir, "public")
    alerts.write_append(alerts.public_access_stream(stream), path=out,
                        checkpoint_path=os.path.join(scratch_dir, "cp")).awaitTermination()
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(workspace.flag_public_access(config))


def test_sustained_load_stream_equals_batch(spark, root_small, scratch_dir):
    lines = read_table(spark, root_small, "gateway_report_lines")
    # A made-up counter line far in the future closes every real window in the stream.
    closer = spark.createDataFrame(
        [("gwz", "D:/gw/Report/SystemCounterAggregationReport_20270101_00.csv", 1,
          "gz,SystemCPUPercent,1,1,1,2027-01-01T00:00:00Z,2027-01-01T00:05:00Z", ts("2027-01-01T00:05:00Z"))],
        LINE_SCHEMA,
    )
    parts = _write_in_parts(lines.unionByName(closer), os.path.join(scratch_dir, "lines"), "collected_at", 4)
    inbox = os.path.join(scratch_dir, "inbox")
    _flatten_into(parts, inbox)
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    out = os.path.join(scratch_dir, "load")
    alerts.write_append(alerts.sustained_load_stream(stream), path=out,
                        checkpoint_path=os.path.join(scratch_dir, "cp")).awaitTermination()
    got = spark.read.parquet(out).filter(F.col("GatewayObjectId") != "gz")
    want = gateway.alert_sustained_load(lines)
    assert rows_of_spark(got) == rows_of_spark(want) and len(rows_of_spark(want)) > 0


def test_egress_stream_join_equals_batch(spark, root_small, scratch_dir):
    from opslens.operators import security, workspace
    from opslens.operators.audit import ingest_user_activity_wide
    from opslens.operators.sessions import structured_logs

    as_of = "2026-10-31T00:00:00Z"
    pages = read_table(spark, root_small, "api_pages")
    logs = read_table(spark, root_small, "session_logs")
    oap = security.access_point_workspaces_seen(workspace.workspace_config(pages), as_of=as_of)
    admins = security.admin_names(workspace.permissions(pages), as_of=as_of)
    acts = ingest_user_activity_wide(pages, as_of=as_of, lookback_hours=720)
    creations = (acts.filter(F.col("ActivityType") == "CreateNotebook").withColumn("_user", F.lower("UserId"))
                 .join(admins, "_user", "left_semi")
                 .select("WorkspaceId", "UserId", "ItemName", F.col("TimeGenerated").alias("NotebookCreated")))
    calls = security.egress_calls(structured_logs(logs)).select(
        "WorkspaceId", F.col("TimeGenerated").alias("NetworkCall"), "LogMessage")
    want = security.correlate_egress(creations, calls, oap)

    def as_stream(df, name, order):
        parts = _write_in_parts(df, os.path.join(scratch_dir, name), order, 3)
        inbox = os.path.join(scratch_dir, name + "_in")
        _flatten_into(parts, inbox)
        return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(inbox)

    joined = alerts.egress_stream(as_stream(creations, "creations", "NotebookCreated"),
                                  as_stream(calls, "calls", "NetworkCall"), oap, lateness="40 days")
    out = os.path.join(scratch_dir, "alerts")
    alerts.write_append(joined, path=out, checkpoint_path=os.path.join(scratch_dir, "cp")).awaitTermination()
    got = spark.read.parquet(out)
    assert rows_of_spark(got) == rows_of_spark(want) and len(rows_of_spark(want)) > 0
