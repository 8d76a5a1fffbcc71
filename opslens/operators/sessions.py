"""Spark sessions, applications, resource samples, logs and history metrics,
and the fleet reports over them.

Sessions are listed every few hours, so the session table keeps one row per
session version. Resource documents become one driver row, one row per
executor and one aggregate row through a single ``inline`` over a
concatenated array, so each document is scanned once. Log text is split
into lines with ``posexplode``; everything stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.reference_sql import AS_OF, iso_sql, utc
from opslens.functions.timefmt import as_timestamp, duration_ms, parse_iso, strip_ws, utc_date
from opslens.functions.values import array_len, nonblank, vget, vkind, vraw, vsize
from opslens.operators.runs import in_window
from opslens.sources.catalog import latest_by, latest_call, workspace_directory
from opslens.sources.pages import array_records, listing_records, object_records, pages_of

ACTIVE_STATES = ("idle", "busy", "starting")
FAILED_STATES = ("error", "dead", "killed")

_METRICS = [
    ("CpuUsagePercent", "cpuUsagePercent", "double"),
    ("MemoryUsedMB", "memoryUsedMB", "bigint"),
    ("MemoryTotalMB", "memoryTotalMB", "bigint"),
    ("MemoryUsagePercent", "memoryUsagePercent", "double"),
    ("DiskUsedMB", "diskUsedMB", "bigint"),
    ("DiskTotalMB", "diskTotalMB", "bigint"),
    ("NetworkReadMB", "networkReadMB", "bigint"),
    ("NetworkWriteMB", "networkWriteMB", "bigint"),
    ("GcTimeMs", "gcTimeMs", "bigint"),
    ("TasksActive", "tasksActive", "int"),
    ("TasksCompleted", "tasksCompleted", "int"),
    ("TasksFailed", "tasksFailed", "int"),
    ("ShuffleReadMB", "shuffleReadMB", "bigint"),
    ("ShuffleWriteMB", "shuffleWriteMB", "bigint"),
]


# ---------------------------------------------------------------- sessions

def session_records(pages: DataFrame, *, as_of=None) -> DataFrame:
    """Value elements of 200 ``livy_sessions`` pages with the common fields pulled out."""
    r = listing_records(pages, "livy_sessions", as_of=as_of, raw=("log", "logs"))
    app = F.coalesce(nonblank(vget("v", "appId")), nonblank(vget("v", "applicationId")),
                     nonblank(vget("v", "sparkApplicationId")))
    return r.select(
        "workspace_id", "fetched_at", "page_id", "Position", "raw", "v",
        vget("v", "id").alias("SessionId"),
        app.alias("ApplicationId"),
        vget("v", "state").alias("State"),
        vget("v", "name").alias("ItemName"),
    )


def _session_logs(raw: Column, v: Column) -> Column:
    def non_empty(path):
        return (vkind(v, path) == "array") & (vsize(v, path) > 0)

    return F.when(non_empty("log"), raw["log"]).when(non_empty("logs"), raw["logs"])


def ingest_livy_sessions(pages: DataFrame, *, as_of, lookback_hours: float | None = 24) -> DataFrame:
    """Typed Spark session table: one row per (session, state, last update).

    Sessions with an unknown submission time are kept by the lookback. The
    workspace name comes from the tenant workspace listing.
    """
    r = session_records(pages)
    submitted = parse_iso(vget("v", "submittedDateTime"))
    if lookback_hours:
        lo = as_timestamp(as_of) - F.make_dt_interval(secs=F.lit(float(lookback_hours) * 3600.0))
        r = r.filter(submitted.isNull() | (submitted >= lo))
    created = F.coalesce(parse_iso(vget("v", "createdAt")), parse_iso(vget("v", "createdTime")))
    rows = r.select(
        "workspace_id", "fetched_at", "page_id", "Position", "SessionId", "ApplicationId", "State", "ItemName",
        vget("v", "itemId").alias("ItemId"),
        vget("v", "itemType").alias("ItemType"),
        vget("v", "owner").alias("Owner"),
        vget("v", "proxyUser").alias("ProxyUser"),
        vget("v", "kind").alias("Kind"),
        vget("v", "driverLogUrl").alias("DriverLogUrl"),
        F.coalesce(vget("v", "sparkUiUrl"), vget("v", "appInfo.sparkUiUrl")).alias("SparkUiUrl"),
        _session_logs(F.col("raw"), F.col("v")).alias("SessionLogs"),
        created.alias("CreatedTime"),
        F.coalesce(parse_iso(vget("v", "lastUpdatedAt")), parse_iso(vget("v", "lastUpdatedTime")), created).alias(
            "LastUpdatedTime"
        ),
    )
    rows = latest_by(rows, ["SessionId", "State", "LastUpdatedTime"], order=("fetched_at", "page_id", "Position"))
    names = workspace_directory(pages, latest_call_only=True).select(F.col("WorkspaceId").alias("workspace_id"), "WorkspaceName")
    rows = rows.join(names, on="workspace_id", how="left")
    return rows.select(
        F.coalesce("LastUpdatedTime", as_timestamp(as_of)).alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        "SessionId", "ApplicationId", "ItemType", "ItemId", "ItemName", "Owner", "ProxyUser", "Kind", "State",
        "DriverLogUrl", "SparkUiUrl", "SessionLogs", "CreatedTime", "LastUpdatedTime", "WorkspaceName",
    )


def current_sessions(pages: DataFrame, *, as_of) -> DataFrame:
    """Each session's record in the newest 200 listing page fetched by ``as_of``."""
    r = session_records(pages, as_of=as_of).filter(F.col("SessionId").isNotNull())
    return latest_by(
        r.select("SessionId", "workspace_id", "State", "ApplicationId", "ItemName", "fetched_at", "page_id", "Position"),
        ["SessionId"],
        order=("fetched_at", "page_id", "Position"),
    )


def newest_session_records(pages: DataFrame) -> DataFrame:
    """Each session's newest listed record: item id, type and name."""
    r = session_records(pages).filter(F.col("SessionId").isNotNull())
    r = r.select(
        "SessionId", "ItemName",
        vget("v", "itemId").alias("ItemId"),
        vget("v", "itemType").alias("ItemType"),
        "fetched_at", "page_id", "Position",
    )
    return latest_by(r, ["SessionId"], order=("fetched_at", "page_id", "Position")).drop(
        "fetched_at", "page_id", "Position"
    )


def failed_sessions(pages: DataFrame, *, as_of) -> DataFrame:
    """Session versions of the last 24 hours in state error, dead or killed."""
    s = ingest_livy_sessions(pages, as_of=as_of, lookback_hours=None)
    s = s.filter(in_window(F.col("TimeGenerated"), as_of, minutes=24 * 60, lower_inclusive=False))
    s = s.filter(F.col("State").isin(*FAILED_STATES))
    return s.select("TimeGenerated", "WorkspaceName", F.col("ItemName").alias("SessionName"), "State",
                    F.col("SessionLogs").alias("Log"), "SessionId")


def application_details(pages: DataFrame) -> DataFrame:
    """Latest 200 sizing record per session (``parent_id`` of the detail page)."""
    d = object_records(pages, "spark_application_detail").filter(F.col("v").isNotNull())
    d = d.select(
        F.col("parent_id").alias("SessionId"),
        F.col("workspace_id").alias("_detail_ws"),
        vget("v", "driverCores", "int").alias("DriverCores"),
        vget("v", "driverMemory").alias("DriverMemory"),
        vget("v", "executorCores", "int").alias("ExecutorCores"),
        vget("v", "executorMemory").alias("ExecutorMemory"),
        vget("v", "numExecutors", "int").alias("ExecutorCount"),
        vget("v", "duration", "bigint").alias("Duration"),
        "fetched_at", "page_id",
    )
    return latest_by(d.filter(F.col("SessionId").isNotNull()), ["SessionId"]).drop("fetched_at", "page_id")


def recent_sessions(pages: DataFrame, *, as_of) -> DataFrame:
    """Session versions of the last 24 hours with their sizing."""
    s = ingest_livy_sessions(pages, as_of=as_of, lookback_hours=None)
    s = s.filter(in_window(F.col("TimeGenerated"), as_of, minutes=24 * 60, lower_inclusive=False))
    d = application_details(pages).select("SessionId", "ExecutorCount", "ExecutorCores")
    out = s.join(d, on="SessionId", how="left")
    return out.select("TimeGenerated", "WorkspaceName", F.col("ItemName").alias("SessionName"), "State",
                      "SessionId", "ExecutorCount", "ExecutorCores")


def session_state_counts(pages: DataFrame, *, as_of) -> DataFrame:
    """Number of sessions per current state (exact, case-sensitive)."""
    cur = current_sessions(pages, as_of=as_of)
    return cur.groupBy("State").agg(F.count(F.lit(1)).alias("Sessions"))


# ---------------------------------------------------------- applications

def ingest_spark_applications(pages: DataFrame, *, as_of, lookback_hours: float | None = 24, n: int = 500) -> DataFrame:
    """Applications per workspace with sizing and tags: the first ``n`` of the
    latest listing in response order, after the lookback (unknown times kept)."""
    latest = latest_call(pages, "spark_applications", as_of=as_of)
    r = listing_records(latest, "spark_applications", raw=("tags",))
    submitted = parse_iso(vget("v", "submissionTime"))
    if lookback_hours:
        lo = as_timestamp(as_of) - F.make_dt_interval(secs=F.lit(float(lookback_hours) * 3600.0))
        r = r.filter(submitted.isNull() | (submitted >= lo))
    order = Window.partitionBy("workspace_id").orderBy("page_no", "Position")
    r = r.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= n)
    apps = r.select(
        F.col("workspace_id").alias("WorkspaceId"),
        vget("v", "itemId").alias("ItemId"),
        vget("v", "itemType").alias("ItemType"),
        vget("v", "id").alias("SessionId"),
        vget("v", "appId").alias("ApplicationId"),
        vget("v", "name").alias("ApplicationName"),
        vget("v", "state").alias("State"),
        submitted.alias("SubmissionTime"),
        vget("v", "kind").alias("Kind"),
        vget("v", "sparkVersion").alias("SparkVersion"),
        F.coalesce(F.col("raw.tags"), F.lit("{}")).alias("Tags"),
    )
    d = application_details(pages).drop("_detail_ws")
    out = apps.join(d, on="SessionId", how="left")
    return out.select(
        "WorkspaceId", "ItemId", "ItemType", "SessionId", "ApplicationId", "ApplicationName", "State",
        "SubmissionTime", "Kind", "SparkVersion", "DriverCores", "DriverMemory", "ExecutorCores",
        "ExecutorMemory", "ExecutorCount", "Duration", "Tags",
        as_timestamp(as_of).alias("CollectedAt"),
        F.lit("SparkApplicationItem").alias("MetricType"),
    )


# ------------------------------------------------------- resource samples

def _metric_columns(m: Column) -> list[Column]:
    return [F.try_variant_get(m, "$." + path, t).alias(name) for name, path, t in _METRICS]


def _non_empty_object(v: Column, path: str) -> Column:
    node = vraw(v, path)
    return (vkind(v, path) == "object") & (F.schema_of_variant(node) != "OBJECT<>")


def resource_entries(pages: DataFrame) -> DataFrame:
    """One row per driver, executor and aggregate entry of each 200 resource document."""
    d = object_records(pages, "resource_usage").filter(F.col("v").isNotNull())
    v = F.col("v")
    entry = "struct<ResourceType:string,ExecutorId:string,m:variant>"
    empty = F.array().cast(f"array<{entry}>")
    driver = F.when(
        _non_empty_object(v, "driver"),
        F.array(F.struct(F.lit("driver").alias("ResourceType"), F.lit(None).cast("string").alias("ExecutorId"),
                         vraw(v, "driver").alias("m"))),
    )
    execs = F.transform(
        F.try_variant_get(v, "$.executors", "array<variant>"),
        lambda e: F.struct(F.lit("executor").alias("ResourceType"),
                           F.try_variant_get(e, "$.executorId", "string").alias("ExecutorId"), e.alias("m")),
    )
    agg = F.when(
        _non_empty_object(v, "aggregates"),
        F.array(F.struct(F.lit("aggregate").alias("ResourceType"), F.lit(None).cast("string").alias("ExecutorId"),
                         vraw(v, "aggregates").alias("m"))),
    )
    entries = F.concat(F.coalesce(driver, empty), F.coalesce(execs.cast(f"array<{entry}>"), empty), F.coalesce(agg, empty))
    exploded = d.select(
        "workspace_id", "item_id", "parent_id", "fetched_at", "page_id",
        parse_iso(vget(v, "timestamp")).alias("Timestamp"),
        F.inline(entries),
    )
    return exploded.select(
        "workspace_id", "item_id", "parent_id", "fetched_at", "page_id", "Timestamp", "ResourceType", "ExecutorId",
        *_metric_columns(F.col("m")),
    )


_RESOURCE_COLUMNS = [
    "TimeGenerated", "WorkspaceId", "SessionId", "ApplicationId", "ItemType", "ItemId", "ItemName", "ResourceType",
    "ExecutorId", "CpuUsagePercent", "MemoryUsedMB", "MemoryTotalMB", "MemoryUsagePercent", "DiskUsedMB",
    "DiskTotalMB", "NetworkReadMB", "NetworkWriteMB", "GcTimeMs", "TasksActive", "TasksCompleted", "TasksFailed",
    "ShuffleReadMB", "ShuffleWriteMB", "Timestamp",
]


def ingest_resource_usage(pages: DataFrame, *, as_of) -> DataFrame:
    """Resource samples: driver, executor and aggregate rows per document."""
    e = resource_entries(pages)
    items = newest_session_records(pages).withColumnRenamed("SessionId", "item_id")
    e = e.join(items, on="item_id", how="left")
    return e.select(
        F.coalesce("Timestamp", as_timestamp(as_of)).alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("item_id").alias("SessionId"),
        F.col("parent_id").alias("ApplicationId"),
        *[c for c in _RESOURCE_COLUMNS[4:]],
    )


def active_session_resources(pages: DataFrame, *, as_of) -> DataFrame:
    """Resource rows of sessions currently idle, busy or starting with an application id."""
    cur = current_sessions(pages, as_of=as_of)
    active = cur.filter(F.col("State").isin(*ACTIVE_STATES) & F.col("ApplicationId").isNotNull()).select("SessionId")
    r = ingest_resource_usage(pages, as_of=as_of).filter(F.col("TimeGenerated") <= as_timestamp(as_of))
    r = r.join(active, on="SessionId", how="left_semi")
    return r.select("TimeGenerated", "WorkspaceId", "SessionId", "ApplicationId", "ResourceType", "ExecutorId",
                    "CpuUsagePercent", "MemoryUsedMB", "MemoryTotalMB", "DiskUsedMB", "DiskTotalMB", "Timestamp")


def utilisation_stats(pages: DataFrame, *, as_of) -> DataFrame:
    """Min, max and mean CPU and memory usage per resource type (driver, executor)."""
    r = ingest_resource_usage(pages, as_of=as_of)
    r = r.filter(F.col("ResourceType").isin("driver", "executor") & (F.col("TimeGenerated") <= as_timestamp(as_of)))
    return r.groupBy("ResourceType").agg(
        F.count(F.lit(1)).alias("Samples"),
        F.min("CpuUsagePercent").alias("MinCpu"),
        F.max("CpuUsagePercent").alias("MaxCpu"),
        F.avg("CpuUsagePercent").alias("AvgCpu"),
        F.min("MemoryUsagePercent").alias("MinMemory"),
        F.max("MemoryUsagePercent").alias("MaxMemory"),
        F.avg("MemoryUsagePercent").alias("AvgMemory"),
    )


def _cores(d: DataFrame) -> Column:
    return (F.coalesce("DriverCores", F.lit(0)) + F.coalesce("ExecutorCores", F.lit(0)) * F.coalesce("ExecutorCount", F.lit(0))).cast("long")


def _documents(pages: DataFrame) -> DataFrame:
    """Every 200 resource document: total memory and disk of its driver and executors, and the executors' mean CPU.

    The sums run inside each document's own array, so nothing is shuffled.
    """
    d = object_records(pages, "resource_usage").filter(F.col("v").isNotNull())
    executors = F.coalesce(F.try_variant_get("v", "$.executors", "array<variant>"), F.array().cast("array<variant>"))

    def total(numbers, zero):
        return F.aggregate(numbers, zero, lambda n, x: n + x)

    none = F.lit(0).cast("bigint")

    def summed(key):
        of_executors = F.transform(executors, lambda e: F.coalesce(F.try_variant_get(e, f"$.{key}", "bigint"), none))
        return F.coalesce(vget("v", f"driver.{key}", "bigint"), none) + total(of_executors, none)

    cpu = F.filter(F.transform(executors, lambda e: F.try_variant_get(e, "$.cpuUsagePercent", "double")), F.isnotnull)
    return d.select(
        "workspace_id", "item_id", "page_id", "fetched_at", parse_iso(vget("v", "timestamp")).alias("Timestamp"),
        summed("memoryTotalMB").alias("_mem"), summed("diskTotalMB").alias("_disk"),
        F.when(F.size(cpu) > 0, total(cpu, F.lit(0.0)) / F.size(cpu)).alias("_eff"),
    )


def resource_totals(pages: DataFrame) -> DataFrame:
    """Fleet sizing per workspace: cores from each session's latest detail,
    memory and disk from its latest resource document; missing counts as 0."""
    d = object_records(pages, "spark_application_detail").filter(F.col("v").isNotNull()).select(
        "workspace_id", F.col("parent_id").alias("session"), "fetched_at", "page_id",
        vget("v", "driverCores", "int").alias("DriverCores"),
        vget("v", "executorCores", "int").alias("ExecutorCores"),
        vget("v", "numExecutors", "int").alias("ExecutorCount"),
    )
    d = latest_by(d.filter(F.col("session").isNotNull()), ["workspace_id", "session"])
    cores = d.select("workspace_id", "session", _cores(d).alias("_cores"),
                     F.lit(0.0).alias("_mem_gb"), F.lit(0.0).alias("_disk_gb"))
    docs = _documents(pages).select("workspace_id", F.col("item_id").alias("session"), "Timestamp", "page_id",
                                    "_mem", "_disk")
    docs = latest_by(docs.filter(F.col("session").isNotNull()), ["workspace_id", "session"], order=("Timestamp", "page_id"))
    mem = docs.select("workspace_id", "session", F.lit(0).cast("long").alias("_cores"),
                      (F.coalesce("_mem", F.lit(0)) / 1024.0).alias("_mem_gb"),
                      (F.coalesce("_disk", F.lit(0)) / 1024.0).alias("_disk_gb"))
    per_session = cores.unionByName(mem).groupBy("workspace_id", "session").agg(
        F.sum("_cores").alias("_cores"), F.sum("_mem_gb").alias("_mem_gb"), F.sum("_disk_gb").alias("_disk_gb")
    )
    return per_session.groupBy(F.col("workspace_id").alias("WorkspaceId")).agg(
        F.count(F.lit(1)).alias("Sessions"),
        F.sum("_cores").cast("long").alias("TotalCPUCores"),
        F.sum("_mem_gb").alias("TotalMemoryGB"),
        F.sum("_disk_gb").alias("TotalDiskGB"),
    )


def resource_by_session(pages: DataFrame, *, as_of) -> DataFrame:
    """Average cores, memory and executor efficiency per session over the last 24 hours."""
    docs = _documents(pages).filter(
        in_window(F.col("Timestamp"), as_of, minutes=24 * 60, lower_inclusive=False)
    )
    per = docs.groupBy(F.col("item_id").alias("SessionId")).agg(
        F.avg(F.coalesce("_mem", F.lit(0)) / 1024.0).alias("AvgMemory"),
        F.avg("_eff").alias("AvgEfficiency"),
    )
    d = application_details(pages)
    cores = d.select("SessionId", _cores(d).cast("double").alias("AvgCPU"))
    names = newest_session_records(pages).select("SessionId", F.col("ItemName").alias("SessionName"))
    out = per.join(cores, on="SessionId", how="left").join(names, on="SessionId", how="left")
    return out.select("SessionId", "SessionName", "AvgCPU", "AvgMemory", "AvgEfficiency")


def bottleneck_summary(pages: DataFrame, *, as_of, limit: float = 0.8) -> DataFrame:
    """Count and mean severity of CPU, memory and disk bottlenecks per workspace over 24 hours.

    Severity is the largest of the CPU, memory and disk usage fractions; its
    name is the bottleneck type when it reaches ``limit``.
    """
    r = ingest_resource_usage(pages, as_of=as_of).filter(F.col("ResourceType").isin("driver", "executor"))
    r = r.filter(in_window(F.col("TimeGenerated"), as_of, minutes=24 * 60, lower_inclusive=False))
    cpu = F.col("CpuUsagePercent") / 100.0
    mem = F.when(F.col("MemoryTotalMB") != 0, F.col("MemoryUsedMB") / F.col("MemoryTotalMB"))
    disk = F.when(F.col("DiskTotalMB") != 0, F.col("DiskUsedMB") / F.col("DiskTotalMB"))
    r = r.select("WorkspaceId", cpu.alias("_cpu"), mem.alias("_mem"), disk.alias("_disk"))
    sev = F.greatest("_cpu", "_mem", "_disk")
    r = r.withColumn("Severity", sev)
    kind = (
        F.when(F.col("Severity").isNull() | (F.col("Severity") < limit), F.lit("none"))
        .when(F.col("_cpu") == F.col("Severity"), F.lit("cpu"))
        .when(F.col("_mem") == F.col("Severity"), F.lit("memory"))
        .otherwise(F.lit("disk"))
    )
    r = r.withColumn("BottleneckType", kind).filter(F.col("BottleneckType") != "none")
    names = workspace_directory(pages, latest_call_only=True).select("WorkspaceId", "WorkspaceName")
    r = r.join(names, on="WorkspaceId", how="left")
    return r.groupBy("BottleneckType", "WorkspaceName").agg(
        F.count(F.lit(1)).alias("Count"), F.avg("Severity").alias("AvgSeverity")
    )


# ------------------------------------------------------------------- logs

def ingest_spark_log_tail(logs: DataFrame, *, n: int = 1000) -> DataFrame:
    """The last ``n`` lines of each downloaded log, numbered from 1, blank lines
    dropped and the rest stripped (so line numbers have gaps)."""
    ok = logs.filter((F.col("http_status") == 200) & F.col("content").isNotNull())
    pieces = F.split(F.col("content"), "\n", -1)
    tail = F.slice(pieces, F.greatest(F.size(pieces) - F.lit(n) + 1, F.lit(1)), n)
    lines = ok.select(
        "workspace_id", "session_id", "application_id", "log_type", "fetched_at", "log_id",
        F.posexplode(tail).alias("_pos", "_line"),
    )
    stripped = strip_ws("_line")
    return lines.filter(stripped != "").select(
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("session_id").alias("SessionId"),
        F.col("application_id").alias("ApplicationId"),
        F.col("log_type").alias("LogType"),
        (F.col("_pos") + 1).cast("int").alias("LineNumber"),
        stripped.alias("LogMessage"),
        F.col("fetched_at").alias("CollectedAt"),
        F.lit("SparkLog").alias("MetricType"),
    )


LOG_LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")
_LOG_PREFIX = r"^(\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) "


def structured_logs(logs: DataFrame, *, n: int = 1000) -> DataFrame:
    """Log lines with the timestamp and level taken from each line's prefix."""
    t = ingest_spark_log_tail(logs, n=n)
    msg = F.col("LogMessage")
    has_prefix = msg.rlike(_LOG_PREFIX)
    stamp = F.try_to_timestamp(
        F.concat(F.lit("20"), F.regexp_extract(msg, _LOG_PREFIX, 1), F.lit("Z")), F.lit("yyyy/MM/dd HH:mm:ssX")
    )
    word = F.regexp_extract(msg, _LOG_PREFIX + r"(\S+)", 2)
    return t.select(
        F.coalesce(F.when(has_prefix, stamp), F.col("CollectedAt")).alias("TimeGenerated"),
        "WorkspaceId", "SessionId", "ApplicationId", "LogType",
        F.lit(None).cast("string").alias("ExecutorId"),
        F.when(has_prefix & word.isin(*LOG_LEVELS), word).alias("LogLevel"),
        "LogMessage",
        F.when(has_prefix, stamp).alias("LogTimestamp"),
        F.col("LineNumber").alias("SequenceNumber"),
    )


def whole_logs(logs: DataFrame) -> DataFrame:
    """All lines of each log as last downloaded, in the form of ``structured_logs``.

    A log only grows, so a line keeps its number from one download to the
    next, however long the log becomes. ``TimeGenerated`` doesn't change either: it is the
    line's own time or that of the last line before it that has one, and NULL
    before the first.
    """
    log = ["SessionId", "ApplicationId", "LogType"]
    ok = logs.filter((F.col("http_status") == 200) & F.col("content").isNotNull())
    latest = latest_by(ok, ["session_id", "application_id", "log_type"], order=("fetched_at", "log_id"))
    so_far = Window.partitionBy(*log).orderBy("SequenceNumber").rowsBetween(Window.unboundedPreceding, 0)
    return structured_logs(latest, n=WHOLE_LOG).withColumn("TimeGenerated", F.last("LogTimestamp", ignorenulls=True).over(so_far))


# ------------------------------------------------------- history metrics

def ingest_spark_app_metrics(pages: DataFrame, *, as_of) -> DataFrame:
    """Application summary per application id (latest page wins)."""
    d = object_records(pages, "app_summary").filter(F.col("v").isNotNull())
    rows = d.select(
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("item_id").alias("SessionId"),
        F.col("parent_id").alias("ApplicationId"),
        vget("v", "name").alias("ApplicationName"),
        vget("v", "duration", "bigint").alias("Duration"),
        parse_iso(vget("v", "startTime")).alias("StartTime"),
        parse_iso(vget("v", "endTime")).alias("EndTime"),
        vget("v", "sparkUser").alias("SparkUser"),
        F.coalesce(vget("v", "completed", "boolean"), F.lit(False)).alias("Completed"),
        "fetched_at", "page_id",
    )
    rows = latest_by(rows, ["ApplicationId"])
    return rows.select(
        as_timestamp(as_of).alias("TimeGenerated"),
        "WorkspaceId", "SessionId", "ApplicationId", "ApplicationName", "Duration", "StartTime", "EndTime",
        "SparkUser", "Completed", F.lit("ApplicationSummary").alias("MetricType"),
    )


def _app_elements(pages: DataFrame, endpoint: str) -> DataFrame:
    return array_records(pages, endpoint).select(
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("item_id").alias("SessionId"),
        F.col("parent_id").alias("ApplicationId"),
        "v", "fetched_at", "page_id", "Position",
    )


def ingest_spark_executor_metrics(pages: DataFrame, *, as_of) -> DataFrame:
    """One row per executor of each application (latest page per application and executor)."""
    e = _app_elements(pages, "app_executors")
    ints = ["rddBlocks", "totalCores", "maxTasks", "activeTasks", "failedTasks", "completedTasks", "totalTasks"]
    rows = e.select(
        "WorkspaceId", "SessionId", "ApplicationId",
        vget("v", "id").alias("ExecutorId"),
        vget("v", "hostPort").alias("HostPort"),
        vget("v", "isActive", "boolean").alias("IsActive"),
        vget("v", "rddBlocks", "int").alias("RddBlocks"),
        vget("v", "memoryUsed", "bigint").alias("MemoryUsed"),
        vget("v", "diskUsed", "bigint").alias("DiskUsed"),
        *[vget("v", k, "int").alias(k[0].upper() + k[1:]) for k in ints[1:]],
        "fetched_at", "page_id", "Position",
    )
    rows = latest_by(rows, ["ApplicationId", "ExecutorId"], order=("fetched_at", "page_id", "Position"))
    return rows.select(
        as_timestamp(as_of).alias("TimeGenerated"),
        "WorkspaceId", "SessionId", "ApplicationId", "ExecutorId", "HostPort", "IsActive", "RddBlocks",
        "MemoryUsed", "DiskUsed", "TotalCores", "MaxTasks", "ActiveTasks", "FailedTasks", "CompletedTasks",
        "TotalTasks", F.lit("Executor").alias("MetricType"),
    )


def ingest_spark_job_metrics(pages: DataFrame, *, as_of) -> DataFrame:
    """One row per Spark job of each application: status, times and task counts."""
    e = _app_elements(pages, "app_jobs")
    sub = parse_iso(vget("v", "submissionTime"))
    comp = parse_iso(vget("v", "completionTime"))
    counts = ["numTasks", "numActiveTasks", "numCompletedTasks", "numSkippedTasks", "numFailedTasks"]
    rows = e.select(
        "WorkspaceId", "SessionId", "ApplicationId",
        vget("v", "jobId", "int").alias("JobId"),
        vget("v", "name").alias("JobName"),
        vget("v", "status").alias("Status"),
        sub.alias("SubmissionTime"),
        comp.alias("CompletionTime"),
        *[vget("v", k, "int").alias(k[0].upper() + k[1:]) for k in counts],
        "fetched_at", "page_id", "Position",
    )
    rows = latest_by(rows, ["ApplicationId", "JobId"], order=("fetched_at", "page_id", "Position"))
    return rows.select(
        as_timestamp(as_of).alias("TimeGenerated"),
        "WorkspaceId", "SessionId", "ApplicationId", "JobId", "JobName", "Status", "SubmissionTime",
        "CompletionTime", duration_ms("SubmissionTime", "CompletionTime").alias("DurationMs"),
        "NumTasks", "NumActiveTasks", "NumCompletedTasks", "NumSkippedTasks", "NumFailedTasks",
        F.lit("Job").alias("MetricType"),
    )


def spark_stage_metrics(pages: DataFrame, *, as_of) -> DataFrame:
    """Stage-level history: duration, task counts and shuffle bytes per stage attempt."""
    e = _app_elements(pages, "app_stages")
    start = parse_iso(vget("v", "submissionTime"))
    end = parse_iso(vget("v", "completionTime"))
    rows = e.select(
        "WorkspaceId", "SessionId", "ApplicationId",
        vget("v", "stageId", "int").alias("StageId"),
        vget("v", "attemptId", "int").alias("AttemptId"),
        vget("v", "status").alias("Status"),
        start.alias("StartTime"),
        end.alias("EndTime"),
        vget("v", "numTasks", "int").alias("TaskCount"),
        vget("v", "numCompleteTasks", "int").alias("SuccessfulTasks"),
        vget("v", "numFailedTasks", "int").alias("FailedTasks"),
        vget("v", "shuffleReadBytes", "bigint").alias("ShuffleReadBytes"),
        vget("v", "shuffleWriteBytes", "bigint").alias("ShuffleWriteBytes"),
        "fetched_at", "page_id", "Position",
    )
    rows = latest_by(rows, ["ApplicationId", "StageId", "AttemptId"], order=("fetched_at", "page_id", "Position"))
    return rows.select(
        as_timestamp(as_of).alias("TimeGenerated"),
        "WorkspaceId", "SessionId", "ApplicationId", F.lit("Stage").alias("MetricType"), "StageId", "AttemptId",
        "Status", "StartTime", "EndTime", duration_ms("StartTime", "EndTime").alias("DurationMs"), "TaskCount",
        "SuccessfulTasks", "FailedTasks", "ShuffleReadBytes", "ShuffleWriteBytes",
    )


# -------------------------------------------------------------- drill-down

def _latest_array_size(pages: DataFrame, endpoint: str, alias: str) -> DataFrame:
    d = object_records(pages, endpoint, keys=["parent_id", "fetched_at", "page_id"])
    arr = F.try_variant_get(F.try_parse_json("rec"), "$", "array<variant>")
    d = d.select(F.col("parent_id").alias("ApplicationId"), array_len(arr).alias("_n"), "fetched_at", "page_id")
    d = latest_by(d.filter(F.col("ApplicationId").isNotNull()), ["ApplicationId"])
    return d.select("ApplicationId", F.when(F.col("_n") >= 0, F.col("_n")).cast("long").alias(alias))


def recent_app_drilldown(pages: DataFrame, logs: DataFrame, *, as_of, per_workspace: int = 10,
                         log_lines: int = 500) -> DataFrame:
    """For the first recent applications of each workspace's latest listing:
    log line counts per log type and the number of jobs and executors."""
    latest = latest_call(pages, "spark_applications", as_of=as_of)
    r = listing_records(latest, "spark_applications")
    call_time = latest.groupBy("workspace_id").agg(F.max("fetched_at").alias("_F"))
    r = r.join(call_time, on="workspace_id")
    submitted = parse_iso(vget("v", "submissionTime"))
    sid = vget("v", "id")
    r = r.filter((submitted.isNull() | (submitted >= F.col("_F") - F.make_dt_interval(hours=F.lit(6))))
                 & sid.isNotNull() & (sid != ""))
    order = Window.partitionBy("workspace_id").orderBy("page_no", "Position")
    r = r.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= per_workspace)
    apps = r.select(F.col("workspace_id").alias("WorkspaceId"), sid.alias("SessionId"),
                    vget("v", "appId").alias("ApplicationId"))
    chosen = apps.select(F.col("SessionId").alias("session_id"))
    tail = ingest_spark_log_tail(logs.join(chosen, "session_id", "left_semi"), n=log_lines)
    counts = tail.groupBy("SessionId").agg(
        F.count_if(F.col("LogType") == "driver").alias("DriverLines"),
        F.count_if(F.col("LogType") == "executor").alias("ExecutorLines"),
    )
    jobs = _latest_array_size(pages, "app_jobs", "Jobs")
    execs = _latest_array_size(pages, "app_executors", "Executors")
    out = apps.join(counts, on="SessionId", how="left").join(jobs, on="ApplicationId", how="left").join(
        execs, on="ApplicationId", how="left"
    )
    has_app = F.col("ApplicationId").isNotNull()
    return out.select(
        "WorkspaceId", "SessionId", "ApplicationId",
        F.coalesce("DriverLines", F.lit(0)).cast("long").alias("DriverLines"),
        F.coalesce("ExecutorLines", F.lit(0)).cast("long").alias("ExecutorLines"),
        F.when(has_app, F.col("Jobs")).alias("Jobs"),
        F.when(has_app, F.col("Executors")).alias("Executors"),
    )


def spark_core_hours(pages: DataFrame) -> DataFrame:
    """Core hours of Spark applications per workspace, cost centre and day, and how many of them stood idle.

    An application without a sizing page costs nothing here and counts as unsized.
    Idle hours are known only where its executors were measured.
    """
    keys = ["workspace_id", "page_id", "fetched_at"]
    apps = listing_records(pages, "spark_applications", keys=keys).select(
        "workspace_id", vget("v", "id").alias("id"), vget("v", "$.tags['cost-center']").alias("CostCenter"),
        utc_date(parse_iso(vget("v", "submissionTime"))).alias("Day"), "fetched_at", "page_id", "Position")
    apps = latest_by(apps.filter("id IS NOT NULL"), ["id"], order=("fetched_at", "page_id", "Position"))

    sizing = latest_by(pages_of(pages, "spark_application_detail").select("parent_id", "body", "fetched_at", "page_id"), ["parent_id"])

    def size(field):
        return F.coalesce(vget(F.try_parse_json("body"), field, "double"), F.lit(0.0))

    sizing = sizing.select(F.col("parent_id").alias("id"), (
        (size("driverCores") + size("executorCores") * size("numExecutors")) * size("duration") / 3_600_000).alias("_hours"))
    samples = object_records(pages, "resource_usage", keys=["item_id"]).select(
        F.col("item_id").alias("id"), F.explode(F.try_variant_get("v", "$.executors", "array<variant>")).alias("e"))
    load = samples.groupBy("id").agg(F.avg(vget("e", "cpuUsagePercent", "double")).alias("_load"))
    measured = F.when(F.col("_load").isNotNull(), F.coalesce("_hours", F.lit(0.0))).otherwise(0.0)
    return apps.join(sizing, "id", "left").join(load, "id", "left").groupBy(F.col("workspace_id").alias("WorkspaceId"), "CostCenter", "Day").agg(
        F.count(F.lit(1)).alias("Applications"), F.count_if(F.col("_hours").isNull()).alias("Unsized"),
        F.sum(F.coalesce("_hours", F.lit(0.0))).alias("CoreHours"), F.sum(measured).alias("MeasuredCoreHours"),
        F.sum(F.coalesce(measured * (1 - F.col("_load") / 100), F.lit(0.0))).alias("IdleCoreHours"))


# ----------------------------------------------------------- reference SQL
# DuckDB statement of the same result over the landed tables. Blank means
# empty after removing white space, Unicode spaces included.

_WS = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

INGEST_SPARK_LOG_TAIL_SQL = f"""
WITH logs AS (
    SELECT *, string_split(content, chr(10)) AS pieces FROM session_logs
    WHERE http_status = 200 AND content IS NOT NULL
),
tail AS (
    SELECT workspace_id, session_id, application_id, log_type, fetched_at,
           list_slice(pieces, greatest(len(pieces) - 1000 + 1, 1), len(pieces)) AS t
    FROM logs
),
lines AS (
    SELECT workspace_id, session_id, application_id, log_type, fetched_at, x.line, x.n
    FROM tail, unnest(t) WITH ORDINALITY AS x(line, n)
),
stripped AS (
    SELECT *, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS msg FROM lines
)
SELECT workspace_id AS WorkspaceId, session_id AS SessionId, application_id AS ApplicationId, log_type AS LogType,
       CAST(n AS INTEGER) AS LineNumber, msg AS LogMessage, {utc('fetched_at')} AS CollectedAt, 'SparkLog' AS MetricType
FROM stripped WHERE msg <> ''
"""


def _first_nonblank_sql(*paths: str) -> str:
    return "coalesce(" + ", ".join(f"nullif(json_extract_string(rec, '$.{p}'), '')" for p in paths) + ")"


def _livy_sql(lookback_hours) -> str:
    keep = (f"submitted IS NULL OR submitted >= {AS_OF} - INTERVAL {int(lookback_hours)} HOURS"
            if lookback_hours else "true")
    return f"""
WITH recs AS (
    SELECT p.workspace_id, p.page_id, {utc('p.fetched_at')} AS fetched_at, e.pos, e.rec
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'livy_sessions' AND p.http_status = 200 AND json_valid(p.body)
      AND json_type(p.body, '$.value') = 'ARRAY'
),
names AS (
    SELECT json_extract_string(e.rec, '$.id') AS id, json_extract_string(e.rec, '$.displayName') AS name
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'workspaces' AND p.http_status = 200 AND json_valid(p.body)
      AND p.request_id = (SELECT request_id FROM api_pages WHERE endpoint = 'workspaces' AND http_status = 200
                          ORDER BY fetched_at DESC, page_id DESC LIMIT 1)
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(e.rec, '$.id')
                               ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
),
typed AS (
    SELECT *,
           coalesce({iso_sql("json_extract_string(rec, '$.createdAt')")},
                    {iso_sql("json_extract_string(rec, '$.createdTime')")}) AS CreatedTime,
           {iso_sql("json_extract_string(rec, '$.submittedDateTime')")} AS submitted
    FROM recs
),
rows AS (
    SELECT *,
           coalesce({iso_sql("json_extract_string(rec, '$.lastUpdatedAt')")},
                    {iso_sql("json_extract_string(rec, '$.lastUpdatedTime')")}, CreatedTime) AS LastUpdatedTime,
           json_extract_string(rec, '$.id') AS SessionId, json_extract_string(rec, '$.state') AS State
    FROM typed WHERE {keep}
),
picked AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY SessionId, State, LastUpdatedTime
                               ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
)
SELECT coalesce(LastUpdatedTime, {AS_OF}) AS TimeGenerated, workspace_id AS WorkspaceId, SessionId,
       {_first_nonblank_sql('appId', 'applicationId', 'sparkApplicationId')} AS ApplicationId,
       json_extract_string(rec, '$.itemType') AS ItemType, json_extract_string(rec, '$.itemId') AS ItemId,
       json_extract_string(rec, '$.name') AS ItemName, json_extract_string(rec, '$.owner') AS Owner,
       json_extract_string(rec, '$.proxyUser') AS ProxyUser, json_extract_string(rec, '$.kind') AS Kind, State,
       json_extract_string(rec, '$.driverLogUrl') AS DriverLogUrl,
       coalesce(json_extract_string(rec, '$.sparkUiUrl'), json_extract_string(rec, '$.appInfo.sparkUiUrl')) AS SparkUiUrl,
       CASE WHEN json_type(rec, '$.log') = 'ARRAY' AND json_array_length(rec, '$.log') > 0
                 THEN json_extract_string(rec, '$.log')
            WHEN json_type(rec, '$.logs') = 'ARRAY' AND json_array_length(rec, '$.logs') > 0
                 THEN json_extract_string(rec, '$.logs') END AS SessionLogs,
       CreatedTime, LastUpdatedTime, n.name AS WorkspaceName
FROM picked LEFT JOIN names n ON n.id = picked.workspace_id
"""


INGEST_LIVY_SESSIONS_SQL = _livy_sql(24)

STRUCTURED_LOGS_SQL = f"""
WITH t AS ({INGEST_SPARK_LOG_TAIL_SQL}),
p AS (
    SELECT *, regexp_matches(LogMessage, '^\\d{{2}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} ') AS has_prefix,
           try_strptime('20' || substr(LogMessage, 1, 17), '%Y/%m/%d %H:%M:%S') AS stamp,
           regexp_extract(LogMessage, '^\\d{{2}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} (\\S+)', 1) AS word
    FROM t
)
SELECT coalesce(CASE WHEN has_prefix THEN stamp END, CollectedAt) AS TimeGenerated, WorkspaceId, SessionId, ApplicationId,
       LogType, CAST(NULL AS VARCHAR) AS ExecutorId,
       CASE WHEN has_prefix AND word IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL') THEN word END AS LogLevel,
       LogMessage, CASE WHEN has_prefix THEN stamp END AS LogTimestamp, LineNumber AS SequenceNumber
FROM p
"""


def _app_elements_sql(endpoint: str) -> str:
    return f"""
    SELECT p.workspace_id AS WorkspaceId, p.item_id AS SessionId, p.parent_id AS ApplicationId, p.page_id,
           p.fetched_at, e.pos, e.rec
    FROM api_pages p, unnest(CAST(p.body AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = '{endpoint}' AND p.http_status = 200 AND json_valid(p.body) AND json_type(p.body) = 'ARRAY'
    """


def _jint(path: str) -> str:
    return f"TRY_CAST(json_extract(rec, '$.{path}') AS INTEGER)"


def _jlong(path: str) -> str:
    return f"TRY_CAST(json_extract(rec, '$.{path}') AS BIGINT)"


INGEST_SPARK_JOB_METRICS_SQL = f"""
WITH e AS ({_app_elements_sql('app_jobs')}),
k AS (
    SELECT *, {_jint('jobId')} AS JobId FROM e
    QUALIFY row_number() OVER (PARTITION BY ApplicationId, {_jint('jobId')} ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
),
t AS (
    SELECT *, {iso_sql("json_extract_string(rec, '$.submissionTime')")} AS SubmissionTime,
           {iso_sql("json_extract_string(rec, '$.completionTime')")} AS CompletionTime FROM k
)
SELECT {AS_OF} AS TimeGenerated, WorkspaceId, SessionId, ApplicationId, JobId, json_extract_string(rec, '$.name') AS JobName,
       json_extract_string(rec, '$.status') AS Status, SubmissionTime, CompletionTime,
       CAST(trunc((epoch_us(CompletionTime) - epoch_us(SubmissionTime)) / 1000) AS BIGINT) AS DurationMs,
       {_jint('numTasks')} AS NumTasks, {_jint('numActiveTasks')} AS NumActiveTasks,
       {_jint('numCompletedTasks')} AS NumCompletedTasks, {_jint('numSkippedTasks')} AS NumSkippedTasks,
       {_jint('numFailedTasks')} AS NumFailedTasks, 'Job' AS MetricType
FROM t
"""

SPARK_STAGE_METRICS_SQL = f"""
WITH e AS ({_app_elements_sql('app_stages')}),
k AS (
    SELECT * FROM e
    QUALIFY row_number() OVER (PARTITION BY ApplicationId, {_jint('stageId')}, {_jint('attemptId')}
                               ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
),
t AS (
    SELECT *, {iso_sql("json_extract_string(rec, '$.submissionTime')")} AS StartTime,
           {iso_sql("json_extract_string(rec, '$.completionTime')")} AS EndTime FROM k
)
SELECT {AS_OF} AS TimeGenerated, WorkspaceId, SessionId, ApplicationId, 'Stage' AS MetricType,
       {_jint('stageId')} AS StageId, {_jint('attemptId')} AS AttemptId, json_extract_string(rec, '$.status') AS Status,
       StartTime, EndTime, CAST(trunc((epoch_us(EndTime) - epoch_us(StartTime)) / 1000) AS BIGINT) AS DurationMs,
       {_jint('numTasks')} AS TaskCount, {_jint('numCompleteTasks')} AS SuccessfulTasks,
       {_jint('numFailedTasks')} AS FailedTasks, {_jlong('shuffleReadBytes')} AS ShuffleReadBytes,
       {_jlong('shuffleWriteBytes')} AS ShuffleWriteBytes
FROM t
"""

INGEST_SPARK_EXECUTOR_METRICS_SQL = f"""
WITH e AS ({_app_elements_sql('app_executors')}),
k AS (
    SELECT * FROM e
    QUALIFY row_number() OVER (PARTITION BY ApplicationId, json_extract_string(rec, '$.id')
                               ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
)
SELECT {AS_OF} AS TimeGenerated, WorkspaceId, SessionId, ApplicationId, json_extract_string(rec, '$.id') AS ExecutorId,
       json_extract_string(rec, '$.hostPort') AS HostPort, TRY_CAST(json_extract(rec, '$.isActive') AS BOOLEAN) AS IsActive,
       {_jint('rddBlocks')} AS RddBlocks, {_jlong('memoryUsed')} AS MemoryUsed, {_jlong('diskUsed')} AS DiskUsed,
       {_jint('totalCores')} AS TotalCores, {_jint('maxTasks')} AS MaxTasks, {_jint('activeTasks')} AS ActiveTasks,
       {_jint('failedTasks')} AS FailedTasks, {_jint('completedTasks')} AS CompletedTasks,
       {_jint('totalTasks')} AS TotalTasks, 'Executor' AS MetricType
FROM k
"""

INGEST_SPARK_APP_METRICS_SQL = f"""
WITH d AS (
    SELECT * FROM api_pages WHERE endpoint = 'app_summary' AND http_status = 200 AND json_valid(body)
      AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT {AS_OF} AS TimeGenerated, workspace_id AS WorkspaceId, item_id AS SessionId, parent_id AS ApplicationId,
       json_extract_string(body, '$.name') AS ApplicationName, TRY_CAST(json_extract(body, '$.duration') AS BIGINT) AS Duration,
       {iso_sql("json_extract_string(body, '$.startTime')")} AS StartTime,
       {iso_sql("json_extract_string(body, '$.endTime')")} AS EndTime,
       json_extract_string(body, '$.sparkUser') AS SparkUser,
       coalesce(TRY_CAST(json_extract(body, '$.completed') AS BOOLEAN), false) AS Completed,
       'ApplicationSummary' AS MetricType
FROM d
"""

SESSION_STATE_COUNTS_SQL = f"""
WITH recs AS (
    SELECT e.rec, p.fetched_at, p.page_id, e.pos FROM api_pages p,
           unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'livy_sessions' AND p.http_status = 200 AND json_valid(p.body)
      AND {utc('p.fetched_at')} <= {AS_OF} AND json_extract_string(e.rec, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(e.rec, '$.id')
                               ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
)
SELECT json_extract_string(rec, '$.state') AS State, count(*) AS Sessions FROM recs GROUP BY 1
"""

_METRIC_COLS_SQL = ",\n       ".join(
    f"TRY_CAST(json_extract(m, '$.{path}') AS {'DOUBLE' if t == 'double' else 'INTEGER' if t == 'int' else 'BIGINT'}) AS {name}"
    for name, path, t in _METRICS
)

_ENTRIES_SQL = f"""
docs AS (
    SELECT workspace_id, item_id, parent_id, page_id, fetched_at, body,
           {iso_sql("json_extract_string(body, '$.timestamp')")} AS Timestamp
    FROM api_pages WHERE endpoint = 'resource_usage' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
entries AS (
    SELECT docs.*, 'driver' AS ResourceType, CAST(NULL AS VARCHAR) AS ExecutorId, json_extract(body, '$.driver') AS m
    FROM docs WHERE json_type(body, '$.driver') = 'OBJECT' AND json_extract_string(body, '$.driver') <> '{{}}'
    UNION ALL
    SELECT docs.*, 'executor', json_extract_string(x, '$.executorId'), x
    FROM docs, unnest(CAST(json_extract(body, '$.executors') AS JSON[])) AS t(x)
    WHERE json_type(body, '$.executors') = 'ARRAY'
    UNION ALL
    SELECT docs.*, 'aggregate', NULL, json_extract(body, '$.aggregates')
    FROM docs WHERE json_type(body, '$.aggregates') = 'OBJECT' AND json_extract_string(body, '$.aggregates') <> '{{}}'
),
sessions AS (
    SELECT json_extract_string(e.rec, '$.id') AS sid, json_extract_string(e.rec, '$.itemId') AS ItemId,
           json_extract_string(e.rec, '$.itemType') AS ItemType, json_extract_string(e.rec, '$.name') AS ItemName
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'livy_sessions' AND p.http_status = 200 AND json_valid(p.body)
      AND json_extract_string(e.rec, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(e.rec, '$.id')
                               ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
),
usage AS (
    SELECT coalesce(Timestamp, {AS_OF}) AS TimeGenerated, workspace_id AS WorkspaceId, item_id AS SessionId,
           parent_id AS ApplicationId, s.ItemType, s.ItemId, s.ItemName, ResourceType, ExecutorId,
           {_METRIC_COLS_SQL},
           Timestamp
    FROM entries LEFT JOIN sessions s ON s.sid = entries.item_id
)
"""

INGEST_RESOURCE_USAGE_SQL = f"WITH {_ENTRIES_SQL} SELECT * FROM usage"

UTILISATION_STATS_SQL = f"""WITH {_ENTRIES_SQL}
SELECT ResourceType, count(*) AS Samples, min(CpuUsagePercent) AS MinCpu, max(CpuUsagePercent) AS MaxCpu,
       avg(CpuUsagePercent) AS AvgCpu, min(MemoryUsagePercent) AS MinMemory, max(MemoryUsagePercent) AS MaxMemory,
       avg(MemoryUsagePercent) AS AvgMemory
FROM usage WHERE ResourceType IN ('driver', 'executor') AND TimeGenerated <= {AS_OF} GROUP BY ResourceType
"""

BOTTLENECK_SUMMARY_SQL = f"""WITH {_ENTRIES_SQL},
names AS (
    SELECT json_extract_string(e.rec, '$.id') AS id, json_extract_string(e.rec, '$.displayName') AS name
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'workspaces' AND p.http_status = 200
      AND p.request_id = (SELECT request_id FROM api_pages WHERE endpoint = 'workspaces' AND http_status = 200
                          ORDER BY fetched_at DESC, page_id DESC LIMIT 1)
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(e.rec, '$.id') ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
),
f AS (
    SELECT WorkspaceId, CpuUsagePercent / 100.0 AS cpu,
           CASE WHEN MemoryTotalMB <> 0 THEN MemoryUsedMB / MemoryTotalMB END AS mem,
           CASE WHEN DiskTotalMB <> 0 THEN DiskUsedMB / DiskTotalMB END AS disk
    FROM usage WHERE ResourceType IN ('driver', 'executor')
      AND TimeGenerated > {AS_OF} - INTERVAL 24 HOURS AND TimeGenerated <= {AS_OF}
),
s AS (SELECT *, greatest(cpu, mem, disk) AS sev FROM f),
typed AS (
    SELECT WorkspaceId, sev, CASE WHEN sev IS NULL OR sev < 0.8 THEN 'none' WHEN cpu = sev THEN 'cpu'
                                  WHEN mem = sev THEN 'memory' ELSE 'disk' END AS BottleneckType
    FROM s
)
SELECT BottleneckType, n.name AS WorkspaceName, count(*) AS Count, avg(sev) AS AvgSeverity
FROM typed LEFT JOIN names n ON n.id = typed.WorkspaceId
WHERE BottleneckType <> 'none' GROUP BY BottleneckType, n.name
"""


_DETAIL_SQL = """
detail AS (
    SELECT parent_id AS SessionId, workspace_id AS detail_ws,
           TRY_CAST(json_extract(body, '$.driverCores') AS INTEGER) AS DriverCores,
           json_extract_string(body, '$.driverMemory') AS DriverMemory,
           TRY_CAST(json_extract(body, '$.executorCores') AS INTEGER) AS ExecutorCores,
           json_extract_string(body, '$.executorMemory') AS ExecutorMemory,
           TRY_CAST(json_extract(body, '$.numExecutors') AS INTEGER) AS ExecutorCount,
           TRY_CAST(json_extract(body, '$.duration') AS BIGINT) AS Duration
    FROM api_pages WHERE endpoint = 'spark_application_detail' AND http_status = 200 AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND parent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
"""

FAILED_SESSIONS_SQL = f"""
WITH s AS ({_livy_sql(None)})
SELECT TimeGenerated, WorkspaceName, ItemName AS SessionName, State, SessionLogs AS Log, SessionId FROM s
WHERE TimeGenerated > {AS_OF} - INTERVAL 24 HOURS AND TimeGenerated <= {AS_OF} AND State IN ('error', 'dead', 'killed')
"""

RECENT_SESSIONS_SQL = f"""
WITH s AS ({_livy_sql(None)}), {_DETAIL_SQL}
SELECT TimeGenerated, WorkspaceName, ItemName AS SessionName, State, s.SessionId, d.ExecutorCount, d.ExecutorCores
FROM s LEFT JOIN detail d ON d.SessionId = s.SessionId
WHERE TimeGenerated > {AS_OF} - INTERVAL 24 HOURS AND TimeGenerated <= {AS_OF}
"""

INGEST_SPARK_APPLICATIONS_SQL = f"""
WITH calls AS (
    SELECT workspace_id, request_id, max(fetched_at) AS f, max(page_id) AS p FROM api_pages
    WHERE endpoint = 'spark_applications' AND http_status = 200 AND {utc('fetched_at')} <= {AS_OF} GROUP BY ALL
),
latest AS (SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY f DESC, p DESC) = 1),
recs AS (
    SELECT p.workspace_id, p.page_no, e.pos, e.rec,
           {iso_sql("json_extract_string(e.rec, '$.submissionTime')")} AS SubmissionTime
    FROM api_pages p JOIN latest l ON l.workspace_id = p.workspace_id AND l.request_id = p.request_id,
         unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'spark_applications' AND p.http_status = 200
),
kept AS (
    SELECT * FROM recs WHERE SubmissionTime IS NULL OR SubmissionTime >= {AS_OF} - INTERVAL 24 HOURS
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY page_no, pos) <= 500
), {_DETAIL_SQL}
SELECT k.workspace_id AS WorkspaceId, json_extract_string(rec, '$.itemId') AS ItemId,
       json_extract_string(rec, '$.itemType') AS ItemType, json_extract_string(rec, '$.id') AS SessionId,
       json_extract_string(rec, '$.appId') AS ApplicationId, json_extract_string(rec, '$.name') AS ApplicationName,
       json_extract_string(rec, '$.state') AS State, SubmissionTime, json_extract_string(rec, '$.kind') AS Kind,
       json_extract_string(rec, '$.sparkVersion') AS SparkVersion, d.DriverCores, d.DriverMemory, d.ExecutorCores,
       d.ExecutorMemory, d.ExecutorCount, d.Duration, coalesce(json_extract_string(rec, '$.tags'), '{{}}') AS Tags,
       {AS_OF} AS CollectedAt, 'SparkApplicationItem' AS MetricType
FROM kept k LEFT JOIN detail d ON d.SessionId = json_extract_string(rec, '$.id')
"""

ACTIVE_SESSION_RESOURCES_SQL = f"""WITH {_ENTRIES_SQL},
cur AS (
    SELECT json_extract_string(e.rec, '$.id') AS sid, json_extract_string(e.rec, '$.state') AS state,
           {_first_nonblank_sql('appId', 'applicationId', 'sparkApplicationId').replace('rec', 'e.rec')} AS app
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'livy_sessions' AND p.http_status = 200 AND json_valid(p.body)
      AND {utc('p.fetched_at')} <= {AS_OF} AND json_extract_string(e.rec, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(e.rec, '$.id')
                               ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
)
SELECT TimeGenerated, WorkspaceId, SessionId, ApplicationId, ResourceType, ExecutorId, CpuUsagePercent, MemoryUsedMB,
       MemoryTotalMB, DiskUsedMB, DiskTotalMB, Timestamp
FROM usage WHERE TimeGenerated <= {AS_OF}
  AND SessionId IN (SELECT sid FROM cur WHERE state IN ('idle', 'busy', 'starting') AND app IS NOT NULL)
"""

_DOC_TOTALS_SQL = """
doc_totals AS (
    SELECT docs.workspace_id, docs.item_id, docs.page_id, docs.Timestamp,
           sum(coalesce(TRY_CAST(json_extract(e.m, '$.memoryTotalMB') AS BIGINT), 0)) AS mem,
           sum(coalesce(TRY_CAST(json_extract(e.m, '$.diskTotalMB') AS BIGINT), 0)) AS disk,
           avg(CASE WHEN e.ResourceType = 'executor' THEN TRY_CAST(json_extract(e.m, '$.cpuUsagePercent') AS DOUBLE) END) AS eff
    FROM docs LEFT JOIN entries e ON e.page_id = docs.page_id AND e.ResourceType IN ('driver', 'executor')
    GROUP BY ALL
)
"""

RESOURCE_TOTALS_SQL = f"""WITH {_ENTRIES_SQL}, {_DOC_TOTALS_SQL},
d AS (
    SELECT workspace_id, parent_id AS session,
           CAST(coalesce(TRY_CAST(json_extract(body, '$.driverCores') AS INTEGER), 0)
                + coalesce(TRY_CAST(json_extract(body, '$.executorCores') AS INTEGER), 0)
                  * coalesce(TRY_CAST(json_extract(body, '$.numExecutors') AS INTEGER), 0) AS BIGINT) AS cores
    FROM api_pages WHERE endpoint = 'spark_application_detail' AND http_status = 200 AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND parent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workspace_id, parent_id ORDER BY fetched_at DESC, page_id DESC) = 1
),
r AS (
    SELECT workspace_id, item_id AS session, mem / 1024.0 AS mem_gb, disk / 1024.0 AS disk_gb FROM doc_totals
    WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workspace_id, item_id ORDER BY Timestamp DESC NULLS LAST, page_id DESC) = 1
),
per AS (
    SELECT workspace_id, session, sum(cores) AS cores, sum(mem_gb) AS mem_gb, sum(disk_gb) AS disk_gb FROM (
        SELECT workspace_id, session, cores, 0.0 AS mem_gb, 0.0 AS disk_gb FROM d
        UNION ALL SELECT workspace_id, session, 0, mem_gb, disk_gb FROM r
    ) GROUP BY ALL
)
SELECT workspace_id AS WorkspaceId, count(*) AS Sessions, CAST(sum(cores) AS BIGINT) AS TotalCPUCores,
       sum(mem_gb) AS TotalMemoryGB, sum(disk_gb) AS TotalDiskGB
FROM per GROUP BY workspace_id
"""

RESOURCE_BY_SESSION_SQL = f"""WITH {_ENTRIES_SQL}, {_DOC_TOTALS_SQL}, {_DETAIL_SQL},
per AS (
    SELECT item_id AS SessionId, avg(mem / 1024.0) AS AvgMemory, avg(eff) AS AvgEfficiency FROM doc_totals
    WHERE Timestamp > {AS_OF} - INTERVAL 24 HOURS AND Timestamp <= {AS_OF} GROUP BY 1
)
SELECT per.SessionId, s.ItemName AS SessionName,
       CAST(coalesce(d.DriverCores, 0) + coalesce(d.ExecutorCores, 0) * coalesce(d.ExecutorCount, 0) AS DOUBLE)
           * CASE WHEN d.SessionId IS NULL THEN NULL ELSE 1 END AS AvgCPU,
       per.AvgMemory, per.AvgEfficiency
FROM per LEFT JOIN detail d ON d.SessionId = per.SessionId LEFT JOIN sessions s ON s.sid = per.SessionId
"""


def _tail_sql(n: int) -> str:
    return INGEST_SPARK_LOG_TAIL_SQL.replace("len(pieces) - 1000 + 1", f"len(pieces) - {n} + 1")


def _latest_array_size_sql(endpoint: str) -> str:
    return f"""
    SELECT parent_id AS app, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
    FROM api_pages WHERE endpoint = '{endpoint}' AND http_status = 200 AND parent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY fetched_at DESC, page_id DESC) = 1
    """


RECENT_APP_DRILLDOWN_SQL = f"""
WITH calls AS (
    SELECT workspace_id, request_id, max(fetched_at) AS f, max(page_id) AS p FROM api_pages
    WHERE endpoint = 'spark_applications' AND http_status = 200 AND {utc('fetched_at')} <= {AS_OF} GROUP BY ALL
),
latest AS (SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY f DESC, p DESC) = 1),
recs AS (
    SELECT p.workspace_id, p.page_no, e.pos, e.rec, {utc('l.f')} AS F,
           {iso_sql("json_extract_string(e.rec, '$.submissionTime')")} AS submitted
    FROM api_pages p JOIN latest l ON l.workspace_id = p.workspace_id AND l.request_id = p.request_id,
         unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'spark_applications' AND p.http_status = 200
),
chosen AS (
    SELECT workspace_id, json_extract_string(rec, '$.id') AS SessionId, json_extract_string(rec, '$.appId') AS ApplicationId
    FROM recs
    WHERE (submitted IS NULL OR submitted >= F - INTERVAL 6 HOURS) AND coalesce(json_extract_string(rec, '$.id'), '') <> ''
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY page_no, pos) <= 10
),
tail AS ({_tail_sql(500)}),
lines AS (
    SELECT SessionId, count(*) FILTER (WHERE LogType = 'driver') AS d, count(*) FILTER (WHERE LogType = 'executor') AS x
    FROM tail GROUP BY 1
),
jobs AS ({_latest_array_size_sql('app_jobs')}),
execs AS ({_latest_array_size_sql('app_executors')})
SELECT c.workspace_id AS WorkspaceId, c.SessionId, c.ApplicationId, coalesce(l.d, 0) AS DriverLines,
       coalesce(l.x, 0) AS ExecutorLines,
       CASE WHEN c.ApplicationId IS NOT NULL THEN CAST(j.n AS BIGINT) END AS Jobs,
       CASE WHEN c.ApplicationId IS NOT NULL THEN CAST(e.n AS BIGINT) END AS Executors
FROM chosen c LEFT JOIN lines l ON l.SessionId = c.SessionId
LEFT JOIN jobs j ON j.app = c.ApplicationId LEFT JOIN execs e ON e.app = c.ApplicationId
"""


ERROR_LEVELS = ("ERROR", "FATAL")
WHOLE_LOG = 2**31 - 1  # more lines than an array holds
_SOURCE = r"^\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2} \S+ ([^:\s]+):"


def session_log_errors(logs: DataFrame, *, as_of, lookback_hours: float = 24) -> DataFrame:
    """ERROR and FATAL log lines per session, log type and source class over the lookback.

    The source is the word between the level and the first colon of a
    line (``Executor`` in ``... ERROR Executor: ...``). Each group reports
    its lines and the first and last time seen.
    """
    s = structured_logs(logs, n=WHOLE_LOG).filter(F.col("LogLevel").isin(*ERROR_LEVELS))
    s = s.filter(in_window(F.col("TimeGenerated"), as_of, minutes=lookback_hours * 60, lower_inclusive=False))
    s = s.withColumn("Source", F.regexp_extract("LogMessage", _SOURCE, 1))
    return s.groupBy("WorkspaceId", "SessionId", "LogType", "LogLevel", "Source").agg(
        F.count(F.lit(1)).alias("Lines"), F.min("TimeGenerated").alias("FirstSeen"), F.max("TimeGenerated").alias("LastSeen")
    )


SESSION_LOG_ERRORS_SQL = f"""
WITH s AS ({STRUCTURED_LOGS_SQL.replace("len(pieces) - 1000 + 1", "1")})
SELECT WorkspaceId, SessionId, LogType, LogLevel,
       regexp_extract(LogMessage, '^\\d{{2}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} \\S+ ([^:\\s]+):', 1) AS Source,
       count(*) AS Lines, min(TimeGenerated) AS FirstSeen, max(TimeGenerated) AS LastSeen
FROM s WHERE LogLevel IN ('ERROR', 'FATAL') AND TimeGenerated > {AS_OF} - INTERVAL 24 HOURS AND TimeGenerated <= {AS_OF}
GROUP BY ALL
"""

SPARK_CORE_HOURS_SQL = f"""
WITH apps AS (
    SELECT p.workspace_id, json_extract_string(e.rec, '$.id') AS id, json_extract_string(e.rec, '$.tags."cost-center"') AS CostCenter,
           CAST({iso_sql("json_extract_string(e.rec, '$.submissionTime')")} AS DATE) AS Day
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'spark_applications' AND p.http_status = 200 AND json_extract_string(e.rec, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(e.rec, '$.id') ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
),
sizing AS (
    SELECT parent_id, (coalesce(CAST(body->>'$.driverCores' AS DOUBLE), 0)
                       + coalesce(CAST(body->>'$.executorCores' AS DOUBLE), 0) * coalesce(CAST(body->>'$.numExecutors' AS DOUBLE), 0))
                      * coalesce(CAST(body->>'$.duration' AS DOUBLE), 0) / 3600000 AS hours
    FROM api_pages WHERE endpoint = 'spark_application_detail' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY fetched_at DESC, page_id DESC) = 1
),
load AS (
    SELECT item_id, avg(CAST(e.rec->>'$.cpuUsagePercent' AS DOUBLE)) AS u
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.executors') AS JSON[])) AS e(rec)
    WHERE p.endpoint = 'resource_usage' AND p.http_status = 200 GROUP BY ALL
)
SELECT workspace_id AS WorkspaceId, CostCenter, Day, count(*) AS Applications, count(*) FILTER (WHERE s.parent_id IS NULL) AS Unsized,
       coalesce(sum(hours), 0) AS CoreHours, coalesce(sum(hours) FILTER (WHERE u IS NOT NULL), 0) AS MeasuredCoreHours,
       coalesce(sum(hours * (1 - u / 100)), 0) AS IdleCoreHours
FROM apps a LEFT JOIN sizing s ON s.parent_id = a.id LEFT JOIN load l ON l.item_id = a.id GROUP BY ALL
"""
