"""Streaming forms of the gateway, workspace and security alerts.

They reuse the batch expressions. Gateway lines can be collected up to days
late and some are delivered twice, so counting streams drop repeated lines
with ``dropDuplicatesWithinWatermark`` and close a window only when the
event-time watermark, which trails by the allowed lateness, has passed it;
in append mode each alert is then written exactly once. The sustained-load
rules (a minimum and presence checks) are unchanged by repeated lines and
keep no de-duplication state.

Configuration alerts and the silent-gateway alert are evaluated per
micro-batch against stored tables (``foreachBatch``), because they look back
over history. The admin-notebook-egress alert is a watermarked
stream-stream join of notebook creations and external calls, with the
access-point workspaces as a static lookup.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opslens.operators import gateway, workspace
from opslens.operators.runs import in_window
from opslens.operators.security import ALERT_DESCRIPTION, GAP_HOURS, correlate_egress

DEFAULT_LATENESS = "3 days"


def _stream_report_lines(lines: DataFrame, family: str, header_prefix: str) -> DataFrame:
    name = F.substring_index(F.col("file_path"), "/", -1)
    picked = lines.filter(name.startswith(family) & name.endswith(".csv"))
    return picked.filter(~F.col("line").startswith(header_prefix))


def execution_stream(lines_stream: DataFrame, *, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Parsed query-execution rows from a stream of report lines, repeated lines dropped.

    One watermark, on the event time, serves both the de-duplication and
    every window downstream. A line delivered twice is identical, so both
    copies carry the same event time.
    """
    lines = _stream_report_lines(lines_stream, gateway.EXECUTION, "QueryTrackingId,")
    parsed = gateway.parse_executions(lines).withWatermark("TimeGenerated", lateness)
    return parsed.dropDuplicatesWithinWatermark(["Computer", "FilePath", "LineNo"])


def failure_rate_stream(lines_stream: DataFrame, *, lateness: str = DEFAULT_LATENESS,
                        limit_percent: float = 10.0) -> DataFrame:
    """Failure-rate alerts as a stream: a window is emitted once the watermark passes its end."""
    return gateway.failure_rate_windows(execution_stream(lines_stream, lateness=lateness), limit_percent=limit_percent)


def service_error_stream(events_stream: DataFrame, *, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Critical and error gateway events as a stream, each exported copy counted once."""
    rows = gateway.gateway_event_rows(events_stream).withWatermark("TimeGenerated", lateness)
    return gateway.flag_service_errors(rows.dropDuplicatesWithinWatermark(["Computer", "Channel", "RecordId"]))


def public_access_stream(config_stream: DataFrame) -> DataFrame:
    """Stateless filter over new configuration rows."""
    return workspace.flag_public_access(config_stream)


def write_append(stream: DataFrame, *, path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Write a stream to Parquet in append mode; the file sink's log makes each row land once."""
    w = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(path)


def _newest(batch: DataFrame, column: str) -> dt.datetime | None:
    """The latest instant in a column of a micro-batch."""
    micros = batch.agg(F.unix_micros(F.max(column))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def access_point_alerts_per_batch(stored_config: Callable[[], DataFrame], sink: Callable[[DataFrame, int], None], *,
                                  as_of=None, recent_minutes: float = 60) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: new configuration rows checked against the stored table's baseline.

    Each batch is judged at the time of its newest row; ``as_of`` fixes that time for a replay.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        now = as_of if as_of is not None else _newest(batch, "TimeGenerated")
        if now is None:
            return
        baseline = workspace.access_point_baseline(stored_config(), as_of=now)
        recent = batch.filter(in_window(F.col("TimeGenerated"), now, minutes=recent_minutes, lower_inclusive=False))
        sink(workspace.flag_access_point_enabled(recent, baseline), batch_id)

    return run


def slow_query_stream(lines_stream: DataFrame, *, lateness: str = DEFAULT_LATENESS, limit_ms: float = 30000.0) -> DataFrame:
    """Slow-query windows per gateway as a stream (append mode after the watermark)."""
    return gateway.slow_query_windows(execution_stream(lines_stream, lateness=lateness), limit_ms=limit_ms)


def silent_gateway_per_batch(stored_executions: Callable[[], DataFrame], sink: Callable[[DataFrame, int], None], *,
                             as_of_column: str = "TimeGenerated", gap_minutes: int = 60) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for new execution rows: gaps of the gateways in the batch are
    recomputed from the stored table, closing a gap when the row after it has arrived.

    Only gaps that end at a row of the batch are passed on, so each is raised
    once, and only for silence the data itself shows.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("GatewayObjectId").distinct()
        history = stored_executions().join(touched, "GatewayObjectId", "left_semi")
        newest = _newest(batch, as_of_column)
        if newest is None:
            return
        gaps = gateway.silent_periods(history, as_of=newest, gap_minutes=gap_minutes)
        ends = batch.select("GatewayObjectId", F.col(as_of_column).alias("SilentTo")).distinct()
        sink(gaps.join(ends, ["GatewayObjectId", "SilentTo"], "left_semi").select(gaps.columns), batch_id)

    return run


def egress_per_batch(stored_creations: Callable[[], DataFrame], stored_calls: Callable[[], DataFrame],
                     access_point_workspaces: Callable[[], DataFrame],
                     sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for new notebook creations or log calls: pairs that involve a
    new row are correlated against the stored other side, so each pair is emitted once."""
    def run(batch: DataFrame, batch_id: int) -> None:
        oap = access_point_workspaces()
        if "NotebookCreated" in batch.columns:
            hits = correlate_egress(batch, stored_calls(), oap)
        else:
            hits = correlate_egress(stored_creations(), batch, oap)
        sink(hits, batch_id)

    return run


def sustained_load_stream(lines_stream: DataFrame, *, lateness: str = DEFAULT_LATENESS, cpu_limit: float = 80.0,
                          memory_limit: float = 90.0) -> DataFrame:
    """Sustained CPU and memory alerts as a stream (append mode after the watermark).

    The windows run on the aggregation start time, so that column carries
    the watermark. Both rules use only a minimum and the presence of rows,
    which a line delivered twice cannot change, so no de-duplication state
    is kept.
    """
    lines = _stream_report_lines(lines_stream, gateway.COUNTERS, "GatewayObjectId,")
    parsed = gateway.parse_counters(lines).filter(F.col("AggregationStartTimeUTC").isNotNull())
    counters = parsed.withWatermark("AggregationStartTimeUTC", lateness)
    return gateway.sustained_load_windows(counters, cpu_limit=cpu_limit, memory_limit=memory_limit)


def egress_stream(creations: DataFrame, calls: DataFrame, access_point_workspaces: DataFrame, *,
                  lateness: str = "4 hours") -> DataFrame:
    """The admin-notebook-egress alert as a stream-stream join.

    ``creations`` (WorkspaceId, UserId, ItemName, NotebookCreated) and
    ``calls`` (WorkspaceId, NetworkCall, LogMessage) are streams; the
    access-point workspaces (WorkspaceId, WorkspaceName) are a static
    lookup. Both streams carry watermarks, and the join condition bounds
    the call to less than four hours after the creation, so Spark keeps
    state only for rows that can still find a partner.
    """
    c = creations.withWatermark("NotebookCreated", lateness).alias("c")
    k = calls.withWatermark("NetworkCall", lateness).alias("k")
    cond = (
        (F.col("c.WorkspaceId") == F.col("k.WorkspaceId"))
        & (F.col("k.NetworkCall") > F.col("c.NotebookCreated"))
        & (F.col("k.NetworkCall") < F.col("c.NotebookCreated") + F.expr(f"INTERVAL {GAP_HOURS} HOURS"))
    )
    pairs = c.join(k, cond, "inner").select(
        F.col("c.WorkspaceId").alias("WorkspaceId"), "c.UserId", "c.ItemName", "c.NotebookCreated",
        "k.NetworkCall", "k.LogMessage",
    )
    named = pairs.join(access_point_workspaces, "WorkspaceId", "inner")
    return named.select(
        "UserId", "WorkspaceName", "NotebookCreated", "NetworkCall", "ItemName", "LogMessage",
        F.lit("High").alias("AlertSeverity"), F.lit(ALERT_DESCRIPTION).alias("AlertDescription"),
    )
