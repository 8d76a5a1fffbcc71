"""On-premises data gateway telemetry: report-file lines and exported events.

Report files are plain comma-separated text without quoting, one landed row
per line. Parsing is ``split`` plus ``get`` (which gives NULL past the end,
so a short line never fails) and guarded casts; malformed lines never throw.
A line delivered twice is one line (first collection kept).

Windowed alerts use ``F.window`` aligned to the epoch. The silent-gateway
alert first reduces each gateway to (first, last) per hour, because a gap of
more than an hour can only open between hour buckets; the ordered scan then
runs over at most one row per gateway-hour, whatever a busy gateway writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.reference_sql import AS_OF, iso_sql, utc
from opslens.functions.timefmt import as_timestamp, parse_iso
from opslens.functions.values import strict_double, strict_int

EXECUTION = "QueryExecutionReport"
START = "QueryStartReport"
COUNTERS = "SystemCounterAggregationReport"

FILE_LOG = "AMA_FileLog"
EVENT_LOG = "AMA_EventLog"

# Counter names averaged per gateway in the daily pivot.
PIVOT_COUNTERS = ["SystemCPUPercent", "SystemMEMUsedPercent"]

# Event level to severity name.
SEVERITY = {1: "Critical", 2: "Error", 3: "Warning", 4: "Information"}
ALERT_SEVERITIES = ("Critical", "Error")

_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def report_lines(lines: DataFrame, family: str, header_prefix: str, *, time_field: int, within=None) -> DataFrame:
    """Data lines of one report family, one row per (computer, file, line number).

    ``within``, a first and a last instant, drops lines whose own time (field
    ``time_field``) lies outside before anything is shuffled, as copies of a
    line are identical. Lines without a readable time stay: they count by when
    they were first collected.
    """
    name = F.substring_index(F.col("file_path"), "/", -1)
    picked = lines.filter(name.startswith(family) & name.endswith(".csv") & ~F.col("line").startswith(header_prefix))
    if within is not None:
        own_time = parse_iso(_fields(time_field + 1)[time_field], require_zone=True)
        picked = picked.filter(own_time.isNull() | own_time.between(*within))
    first = picked.groupBy("computer", "file_path", "line_no").agg(
        F.min_by(F.struct("line", "collected_at"), F.struct("collected_at", "line")).alias("_l")
    )
    return first.select("computer", "file_path", "line_no", "_l.line", "_l.collected_at")


def _fields(n: int):
    parts = F.split(F.col("line"), ",", -1)
    return [F.coalesce(F.get(parts, k), F.lit("")) for k in range(n)]


def _inside(rows: DataFrame, within) -> DataFrame:
    return rows if within is None else rows.filter(F.col("TimeGenerated").between(*within))


def _row_keys():
    return [F.col("computer").alias("Computer"), F.col("file_path").alias("FilePath"), F.col("line_no").alias("LineNo")]


def gateway_query_executions(lines: DataFrame, *, within=None) -> DataFrame:
    """Typed query-execution rows; a comma inside a message shifts later fields, as sent."""
    return _inside(parse_executions(report_lines(lines, EXECUTION, "QueryTrackingId,", time_field=8, within=within)), within)


def parse_executions(r: DataFrame) -> DataFrame:
    """Parse query-execution data lines (already picked and de-duplicated)."""
    f = _fields(9)
    success = F.lower(f[6])
    end = parse_iso(f[8], require_zone=True)
    return r.select(
        F.coalesce(end, F.col("collected_at")).alias("TimeGenerated"),
        *_row_keys(),
        f[0].alias("QueryTrackingId"),
        f[1].alias("GatewayObjectId"),
        f[2].alias("DataSource"),
        f[3].alias("QueryType"),
        strict_int(f[4]).alias("QueryExecutionDuration"),
        strict_int(f[5]).alias("DataProcessingDuration"),
        F.when(success == "true", F.lit(True)).when(success == "false", F.lit(False)).alias("Success"),
        f[7].alias("ErrorMessage"),
        end.alias("QueryExecutionEndTimeUTC"),
        F.lit("query_execution").alias("LogType"),
        F.lit(FILE_LOG).alias("CollectionSource"),
    )


def gateway_query_starts(lines: DataFrame, *, within=None) -> DataFrame:
    """Typed query-start rows with the base64 query text decoded (NULL when not valid base64 or UTF-8)."""
    r = report_lines(lines, START, "QueryTrackingId,", time_field=5, within=within)
    f = _fields(6)
    decoded = F.when(f[4].rlike(_BASE64), F.try_validate_utf8(F.try_to_binary(f[4], F.lit("base64")).cast("string")))
    start = parse_iso(f[5], require_zone=True)
    rows = r.select(
        F.coalesce(start, F.col("collected_at")).alias("TimeGenerated"),
        *_row_keys(),
        f[0].alias("QueryTrackingId"),
        f[1].alias("GatewayObjectId"),
        f[2].alias("DataSource"),
        f[3].alias("QueryType"),
        f[4].alias("QueryTextBase64"),
        decoded.alias("QueryTextDecoded"),
        start.alias("QueryExecutionStartTimeUTC"),
        F.lit("query_start").alias("LogType"),
        F.lit(FILE_LOG).alias("CollectionSource"),
    )
    return _inside(rows, within)


def gateway_counters(lines: DataFrame, *, within=None) -> DataFrame:
    """Typed five-minute system-counter rows."""
    return _inside(parse_counters(report_lines(lines, COUNTERS, "GatewayObjectId,", time_field=6, within=within)), within)


def parse_counters(r: DataFrame) -> DataFrame:
    """Parse system-counter data lines (already picked and de-duplicated)."""
    f = _fields(7)
    end = parse_iso(f[6], require_zone=True)
    return r.select(
        F.coalesce(end, F.col("collected_at")).alias("TimeGenerated"),
        *_row_keys(),
        f[0].alias("GatewayObjectId"),
        f[1].alias("CounterName"),
        strict_double(f[2]).alias("Max"),
        strict_double(f[3]).alias("Min"),
        strict_double(f[4]).alias("Average"),
        parse_iso(f[5], require_zone=True).alias("AggregationStartTimeUTC"),
        end.alias("AggregationEndTimeUTC"),
        F.lit("system_counters").alias("LogType"),
        F.lit(FILE_LOG).alias("CollectionSource"),
    )


def severity_name(level) -> F.Column:
    expr = None
    for lvl, name in SEVERITY.items():
        expr = (F.when(level == lvl, F.lit(name)) if expr is None else expr.when(level == lvl, F.lit(name)))
    return expr.otherwise(F.lit("Unknown"))


def select_gateway_events(events: DataFrame) -> DataFrame:
    """Keep the gateway's operational events of level 1 to 3 and its application events."""
    keep = ((F.col("channel") == "DataGateway/Operational") & F.col("level").isin(1, 2, 3)) | (
        (F.col("channel") == "Application") & (F.col("provider") == "DataGatewayService")
    )
    return events.filter(keep)


def gateway_event_rows(events: DataFrame) -> DataFrame:
    """Project kept events to the gateway event table (no de-duplication)."""
    return _event_columns(select_gateway_events(events))


def _event_columns(events: DataFrame) -> DataFrame:
    return events.select(
        F.col("time_created").alias("TimeGenerated"),
        F.col("computer").alias("Computer"),
        F.col("channel").alias("Channel"),
        F.col("provider").alias("Provider"),
        F.col("level").alias("Level"),
        F.col("event_code").alias("EventCode"),
        F.col("record_id").alias("RecordId"),
        F.col("message").alias("Message"),
        severity_name(F.col("level")).alias("Severity"),
        F.lit("event_log").alias("LogType"),
        F.lit(EVENT_LOG).alias("CollectionSource"),
    )


def gateway_events(events: DataFrame) -> DataFrame:
    """Gateway service events with a severity name; copies exported twice are identical and count once."""
    first = select_gateway_events(events).groupBy("computer", "channel", "record_id").agg(
        F.min_by(F.struct(*[c for c in events.columns if c not in ("computer", "channel", "record_id")]),
                 F.col("collected_at")).alias("_e")
    ).select("computer", "channel", "record_id", "_e.*")
    return _event_columns(first)


def _last_minutes(as_of, minutes: float):
    """First and last instant of the ``minutes`` before ``as_of``."""
    hi = as_timestamp(as_of)
    return hi - F.make_dt_interval(secs=F.lit(float(minutes) * 60.0)), hi


def gateway_log_counts(lines: DataFrame, *, as_of, window_minutes: float = 60) -> DataFrame:
    """Recent file-log rows per log type, to confirm collection."""
    recent = _last_minutes(as_of, window_minutes)
    allrows = gateway_query_executions(lines, within=recent).select("LogType").unionByName(
        gateway_query_starts(lines, within=recent).select("LogType")
    ).unionByName(gateway_counters(lines, within=recent).select("LogType"))
    return allrows.groupBy("LogType").agg(F.count(F.lit(1)).alias("RecordCount"))


def gateway_severity_counts(events: DataFrame, *, as_of, window_minutes: float = 60) -> DataFrame:
    """Recent gateway events per severity."""
    recent = events.filter(F.col("time_created").between(*_last_minutes(as_of, window_minutes)))
    return gateway_events(recent).groupBy("Severity").agg(F.count(F.lit(1)).alias("EventCount"))


def gateway_query_performance(lines: DataFrame, *, as_of, window_minutes: float = 24 * 60) -> DataFrame:
    """Per data source: query count, success percentage (NULL success left out) and mean duration."""
    e = gateway_query_executions(lines, within=_last_minutes(as_of, window_minutes))
    g = e.groupBy("DataSource").agg(
        F.count(F.lit(1)).alias("TotalQueries"),
        F.count_if(F.col("Success") == F.lit(True)).alias("_ok"),
        F.count("Success").alias("_known"),
        F.avg("QueryExecutionDuration").alias("AvgDurationMs"),
    )
    return g.select(
        "DataSource", "TotalQueries",
        F.when(F.col("_known") > 0, F.col("_ok") * 100.0 / F.col("_known")).alias("SuccessRate"),
        "AvgDurationMs",
    )


def gateway_counter_pivot(lines: DataFrame, *, as_of, window_minutes: float = 24 * 60) -> DataFrame:
    """Mean CPU and memory percentage per gateway, one column per counter."""
    c = gateway_counters(lines, within=_last_minutes(as_of, window_minutes)).filter(F.col("CounterName").isin(*PIVOT_COUNTERS))
    return c.groupBy("GatewayObjectId").pivot("CounterName", PIVOT_COUNTERS).agg(F.avg("Average"))


def gateway_top_errors(lines: DataFrame, *, as_of, window_minutes: float = 24 * 60, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (error message, data source) pairs among failed queries."""
    e = gateway_query_executions(lines, within=_last_minutes(as_of, window_minutes)).filter(F.col("Success") == F.lit(False))
    g = e.groupBy("ErrorMessage", "DataSource").agg(F.count(F.lit(1)).alias("ErrorCount"))
    return g.orderBy(F.col("ErrorCount").desc(), F.col("ErrorMessage").asc(), F.col("DataSource").asc()).limit(k)


# ------------------------------------------------------------------ alerts

def failure_rate_windows(executions: DataFrame, *, limit_percent: float = 10.0) -> DataFrame:
    """Per 15-minute window sliding by 5: total and failed queries; windows above the limit."""
    g = executions.groupBy(F.window("TimeGenerated", "15 minutes", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("TotalQueries"),
        F.count_if(F.col("Success") == F.lit(False)).alias("FailedQueries"),
    )
    rate = F.col("FailedQueries") * 100.0 / F.col("TotalQueries")
    return g.filter(rate > limit_percent).select(
        F.col("w.start").alias("WindowStart"), F.col("w.end").alias("WindowEnd"), "TotalQueries", "FailedQueries",
        rate.alias("FailureRate"),
    )


def alert_failure_rate(lines: DataFrame, *, limit_percent: float = 10.0) -> DataFrame:
    """Alert on every sliding 15-minute window where more than 10 percent of queries failed."""
    return failure_rate_windows(gateway_query_executions(lines), limit_percent=limit_percent)


def slow_query_windows(executions: DataFrame, *, limit_ms: float = 30000.0) -> DataFrame:
    e = executions.filter(F.col("QueryExecutionDuration").isNotNull())
    g = e.groupBy("GatewayObjectId", F.window("TimeGenerated", "15 minutes", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("Queries"), F.avg("QueryExecutionDuration").alias("AvgDurationMs")
    )
    return g.filter(F.col("AvgDurationMs") > limit_ms).select(
        "GatewayObjectId", F.col("w.start").alias("WindowStart"), F.col("w.end").alias("WindowEnd"), "Queries",
        "AvgDurationMs",
    )


def alert_slow_queries(lines: DataFrame, *, limit_ms: float = 30000.0) -> DataFrame:
    """Alert on 15-minute windows where a gateway's mean query duration exceeds 30 s."""
    return slow_query_windows(gateway_query_executions(lines), limit_ms=limit_ms)


def flag_service_errors(events: DataFrame) -> DataFrame:
    e = events.filter(F.col("Severity").isin(*ALERT_SEVERITIES))
    return e.select(
        "TimeGenerated", "Computer", "Channel", "Provider", "RecordId", "Severity", "Message",
        F.when(F.col("Severity") == "Critical", F.lit("High")).otherwise(F.lit("Medium")).alias("AlertSeverity"),
    )


def alert_service_errors(events: DataFrame) -> DataFrame:
    """Alert rows for gateway service events of Critical or Error severity."""
    levels = [level for level, name in SEVERITY.items() if name in ALERT_SEVERITIES]
    return flag_service_errors(gateway_events(events.filter(F.col("level").isin(levels))))


def sustained_load_windows(counters: DataFrame, *, cpu_limit: float = 80.0, memory_limit: float = 90.0) -> DataFrame:
    c = counters.filter(F.col("Average").isNotNull() & F.col("AggregationStartTimeUTC").isNotNull())
    cpu_rows = c.filter(F.col("CounterName") == "SystemCPUPercent").withColumn(
        "w", F.window("AggregationStartTimeUTC", "10 minutes", "5 minutes")
    )
    cpu = cpu_rows.groupBy("GatewayObjectId", "w").agg(
        F.min("Average").alias("MinAverage"),
        F.count_if(F.col("AggregationStartTimeUTC") == F.col("w.start")).alias("_first"),
        F.count_if(F.col("AggregationStartTimeUTC") == F.col("w.start") + F.expr("INTERVAL 5 MINUTES")).alias("_second"),
    )
    cpu = cpu.filter((F.col("_first") > 0) & (F.col("_second") > 0) & (F.col("MinAverage") > cpu_limit)).select(
        "GatewayObjectId", F.lit("cpu").alias("Rule"), F.col("w.start").alias("WindowStart"),
        F.col("w.end").alias("WindowEnd"), "MinAverage",
    )
    mem = c.filter(F.col("CounterName") == "SystemMEMUsedPercent").groupBy(
        "GatewayObjectId", F.window("AggregationStartTimeUTC", "5 minutes").alias("w")
    ).agg(F.min("Average").alias("MinAverage"))
    mem = mem.filter(F.col("MinAverage") > memory_limit).select(
        "GatewayObjectId", F.lit("memory").alias("Rule"), F.col("w.start").alias("WindowStart"),
        F.col("w.end").alias("WindowEnd"), "MinAverage",
    )
    return cpu.unionByName(mem)


def alert_sustained_load(lines: DataFrame, *, cpu_limit: float = 80.0, memory_limit: float = 90.0) -> DataFrame:
    """Alert when CPU stays above 80 for 10 minutes, or memory above 90 for 5 minutes."""
    return sustained_load_windows(gateway_counters(lines), cpu_limit=cpu_limit, memory_limit=memory_limit)


def silent_periods(executions: DataFrame, *, as_of, gap_minutes: int = 60) -> DataFrame:
    """Every gap longer than ``gap_minutes`` between a gateway's consecutive rows, and an open
    gap from its last row to ``as_of``."""
    hi = as_timestamp(as_of)
    e = executions.filter(F.col("TimeGenerated") <= hi).select("GatewayObjectId", "TimeGenerated")
    bucket = F.floor(F.unix_seconds("TimeGenerated") / (gap_minutes * 60))
    per = e.groupBy("GatewayObjectId", bucket.alias("_b")).agg(
        F.min("TimeGenerated").alias("_first"), F.max("TimeGenerated").alias("_last")
    )
    w = Window.partitionBy("GatewayObjectId").orderBy("_b")
    nxt = per.withColumn("_next", F.lead("_first").over(w))
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    closed = nxt.filter(F.col("_next").isNotNull() & (F.col("_next") - F.col("_last") > gap)).select(
        "GatewayObjectId", F.col("_last").alias("SilentFrom"), F.col("_next").alias("SilentTo")
    )
    last = per.groupBy("GatewayObjectId").agg(F.max("_last").alias("SilentFrom"))
    open_gap = last.filter(hi - F.col("SilentFrom") > gap).select(
        "GatewayObjectId", "SilentFrom", F.lit(None).cast("timestamp").alias("SilentTo")
    )
    both = closed.unionByName(open_gap)
    until = F.coalesce("SilentTo", hi)
    minutes = F.floor((F.unix_micros(until) - F.unix_micros("SilentFrom")) / F.lit(60_000_000)).cast("long")
    return both.select("GatewayObjectId", "SilentFrom", "SilentTo", minutes.alias("GapMinutes"))


def alert_silent_gateway(lines: DataFrame, *, as_of, gap_minutes: int = 60) -> DataFrame:
    """Alert on every period of an hour or more in which a gateway sent no query data."""
    return silent_periods(gateway_query_executions(lines), as_of=as_of, gap_minutes=gap_minutes)


def query_shape(text) -> F.Column:
    """A query text without what differs between its runs: quoted parts and digits become ``?``, white space one space."""
    for pattern, sign in (("'[^']*'", "?"), ("[0-9]+", "?"), ("[ \\t\\r\\n]+", " ")):
        text = F.regexp_replace(text, pattern, sign)
    return F.btrim(text)


def gateway_costly_queries(lines: DataFrame) -> DataFrame:
    """Per data source and query shape: runs, unfinished and failed ones, and their durations.

    Starts and executions are matched by tracking id. A start without an execution
    counts as one unfinished run; one with several counts once for each.
    """
    starts = gateway_query_starts(lines).select(
        "DataSource", query_shape(F.col("QueryTextDecoded")).alias("Shape"), F.col("QueryExecutionStartTimeUTC").alias("Start"),
        F.when(F.col("QueryTrackingId") != "", F.col("QueryTrackingId")).alias("_id"))
    runs = gateway_query_executions(lines).filter("QueryTrackingId <> ''").select(
        F.col("QueryTrackingId").alias("_id"), "Success", F.col("QueryExecutionDuration").alias("Duration"), F.lit(True).alias("_run"))
    return starts.join(runs, "_id", "left").groupBy("DataSource", "Shape").agg(
        F.count(F.lit(1)).alias("Queries"), F.count_if(F.col("_run").isNull()).alias("Unfinished"),
        F.count_if(~F.col("Success")).alias("Failed"), F.sum("Duration").alias("TotalDuration"), F.max("Duration").alias("MaxDuration"),
        F.max("Start").alias("LastStart"))


# ----------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the landed tables (views named
# after the tables); the tests compare each query with its statement.

def _lines_sql(family: str, header: str) -> str:
    return f"""
    SELECT computer, file_path, line_no, arg_min(line, collected_at) AS line, min(collected_at) AS collected_at
    FROM gateway_report_lines
    WHERE starts_with(regexp_extract(file_path, '[^/]*$'), '{family}')
      AND ends_with(regexp_extract(file_path, '[^/]*$'), '.csv')
    GROUP BY computer, file_path, line_no
    HAVING NOT starts_with(arg_min(line, collected_at), '{header}')
    """


def _f(k: int) -> str:
    return f"coalesce(string_split(line, ',')[{k + 1}], '')"


def _int(k: int) -> str:
    return f"(CASE WHEN regexp_full_match({_f(k)}, '[+-]?\\d+') THEN TRY_CAST({_f(k)} AS INTEGER) END)"


_EXECUTIONS_SQL = f"""
WITH l AS ({_lines_sql('QueryExecutionReport', 'QueryTrackingId,')}),
ex AS (
    SELECT coalesce({iso_sql(_f(8), require_zone=True)}, {utc('collected_at')}) AS TimeGenerated,
           computer AS Computer, file_path AS FilePath, line_no AS LineNo,
           {_f(0)} AS QueryTrackingId, {_f(1)} AS GatewayObjectId, {_f(2)} AS DataSource, {_f(3)} AS QueryType,
           {_int(4)} AS QueryExecutionDuration, {_int(5)} AS DataProcessingDuration,
           CASE lower({_f(6)}) WHEN 'true' THEN true WHEN 'false' THEN false END AS Success,
           {_f(7)} AS ErrorMessage, {iso_sql(_f(8), require_zone=True)} AS QueryExecutionEndTimeUTC,
           'query_execution' AS LogType, 'AMA_FileLog' AS CollectionSource
    FROM l
)
"""

GATEWAY_QUERY_EXECUTIONS_SQL = _EXECUTIONS_SQL + "SELECT * FROM ex"

GATEWAY_QUERY_PERFORMANCE_SQL = _EXECUTIONS_SQL + f"""
SELECT DataSource, count(*) AS TotalQueries,
       CASE WHEN count(Success) > 0 THEN 100.0 * count(*) FILTER (WHERE Success) / count(Success) END AS SuccessRate,
       avg(QueryExecutionDuration) AS AvgDurationMs
FROM ex WHERE TimeGenerated >= {AS_OF} - INTERVAL 24 HOURS AND TimeGenerated <= {AS_OF}
GROUP BY DataSource
"""

GATEWAY_TOP_ERRORS_SQL = _EXECUTIONS_SQL + f"""
SELECT ErrorMessage, DataSource, count(*) AS ErrorCount
FROM ex WHERE TimeGenerated >= {AS_OF} - INTERVAL 24 HOURS AND TimeGenerated <= {AS_OF} AND Success = false
GROUP BY ErrorMessage, DataSource
ORDER BY ErrorCount DESC, ErrorMessage, DataSource
LIMIT 10
"""

_FIVE_MIN_US = 300_000_000

ALERT_FAILURE_RATE_SQL = _EXECUTIONS_SQL + f""",
w AS (
    SELECT make_timestamp((epoch_us(TimeGenerated) // {_FIVE_MIN_US}) * {_FIVE_MIN_US} - k * {_FIVE_MIN_US}) AS WindowStart,
           Success
    FROM ex, unnest([0, 1, 2]) AS t(k)
)
SELECT WindowStart, WindowStart + INTERVAL 15 MINUTES AS WindowEnd, count(*) AS TotalQueries,
       count(*) FILTER (WHERE Success = false) AS FailedQueries,
       count(*) FILTER (WHERE Success = false) * 100.0 / count(*) AS FailureRate
FROM w GROUP BY WindowStart
HAVING count(*) FILTER (WHERE Success = false) * 100.0 / count(*) > 10
"""

ALERT_SLOW_QUERIES_SQL = _EXECUTIONS_SQL + f""",
w AS (
    SELECT GatewayObjectId, QueryExecutionDuration,
           make_timestamp((epoch_us(TimeGenerated) // {_FIVE_MIN_US}) * {_FIVE_MIN_US} - k * {_FIVE_MIN_US}) AS WindowStart
    FROM ex, unnest([0, 1, 2]) AS t(k)
    WHERE QueryExecutionDuration IS NOT NULL
)
SELECT GatewayObjectId, WindowStart, WindowStart + INTERVAL 15 MINUTES AS WindowEnd, count(*) AS Queries,
       avg(QueryExecutionDuration) AS AvgDurationMs
FROM w GROUP BY GatewayObjectId, WindowStart
HAVING avg(QueryExecutionDuration) > 30000
"""

ALERT_SILENT_GATEWAY_SQL = _EXECUTIONS_SQL + f""",
seq AS (
    SELECT GatewayObjectId, TimeGenerated AS a,
           lead(TimeGenerated) OVER (PARTITION BY GatewayObjectId ORDER BY TimeGenerated) AS b
    FROM ex WHERE TimeGenerated <= {AS_OF}
),
gaps AS (
    SELECT GatewayObjectId, a AS SilentFrom, b AS SilentTo FROM seq WHERE b IS NOT NULL AND b - a > INTERVAL 1 HOUR
    UNION ALL
    SELECT GatewayObjectId, max(a), NULL FROM seq GROUP BY GatewayObjectId
    HAVING {AS_OF} - max(a) > INTERVAL 1 HOUR
)
SELECT GatewayObjectId, SilentFrom, SilentTo,
       (epoch_us(coalesce(SilentTo, {AS_OF})) - epoch_us(SilentFrom)) // 60000000 AS GapMinutes
FROM gaps
"""

_EVENTS_SQL = """
WITH e AS (
    SELECT * FROM gateway_event_log
    QUALIFY row_number() OVER (PARTITION BY computer, channel, record_id ORDER BY collected_at) = 1
),
g AS (
    SELECT {tg} AS TimeGenerated, computer AS Computer, channel AS Channel, provider AS Provider, level AS Level,
           event_code AS EventCode, record_id AS RecordId, message AS Message,
           CASE level WHEN 1 THEN 'Critical' WHEN 2 THEN 'Error' WHEN 3 THEN 'Warning' WHEN 4 THEN 'Information'
                ELSE 'Unknown' END AS Severity,
           'event_log' AS LogType, 'AMA_EventLog' AS CollectionSource
    FROM e
    WHERE (channel = 'DataGateway/Operational' AND level IN (1, 2, 3))
       OR (channel = 'Application' AND provider = 'DataGatewayService')
)
""".replace("{tg}", utc("time_created"))

GATEWAY_EVENTS_SQL = _EVENTS_SQL + "SELECT * FROM g"

GATEWAY_SEVERITY_COUNTS_SQL = _EVENTS_SQL + f"""
SELECT Severity, count(*) AS EventCount FROM g
WHERE TimeGenerated >= {AS_OF} - INTERVAL 1 HOUR AND TimeGenerated <= {AS_OF}
GROUP BY Severity
"""

ALERT_SERVICE_ERRORS_SQL = _EVENTS_SQL + """
SELECT TimeGenerated, Computer, Channel, Provider, RecordId, Severity, Message,
       CASE WHEN Severity = 'Critical' THEN 'High' ELSE 'Medium' END AS AlertSeverity
FROM g WHERE Severity IN ('Critical', 'Error')
"""


def _double(k: int) -> str:
    return (f"(CASE WHEN regexp_full_match({_f(k)}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN TRY_CAST({_f(k)} AS DOUBLE) END)")


_B64 = "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"

GATEWAY_QUERY_STARTS_SQL = f"""
WITH l AS ({_lines_sql('QueryStartReport', 'QueryTrackingId,')})
SELECT coalesce({iso_sql(_f(5), require_zone=True)}, {utc('collected_at')}) AS TimeGenerated,
       computer AS Computer, file_path AS FilePath, line_no AS LineNo,
       {_f(0)} AS QueryTrackingId, {_f(1)} AS GatewayObjectId, {_f(2)} AS DataSource, {_f(3)} AS QueryType,
       {_f(4)} AS QueryTextBase64,
       CASE WHEN regexp_full_match({_f(4)}, '{_B64}') THEN try(decode(from_base64({_f(4)}))) END
           AS QueryTextDecoded,
       {iso_sql(_f(5), require_zone=True)} AS QueryExecutionStartTimeUTC,
       'query_start' AS LogType, 'AMA_FileLog' AS CollectionSource
FROM l
"""

_COUNTERS_SQL = f"""
WITH l AS ({_lines_sql('SystemCounterAggregationReport', 'GatewayObjectId,')}),
c AS (
    SELECT coalesce({iso_sql(_f(6), require_zone=True)}, {utc('collected_at')}) AS TimeGenerated,
           computer AS Computer, file_path AS FilePath, line_no AS LineNo,
           {_f(0)} AS GatewayObjectId, {_f(1)} AS CounterName,
           {_double(2)} AS Max, {_double(3)} AS Min, {_double(4)} AS Average,
           {iso_sql(_f(5), require_zone=True)} AS AggregationStartTimeUTC,
           {iso_sql(_f(6), require_zone=True)} AS AggregationEndTimeUTC,
           'system_counters' AS LogType, 'AMA_FileLog' AS CollectionSource
    FROM l
)
"""

GATEWAY_COUNTERS_SQL = _COUNTERS_SQL + "SELECT * FROM c"

GATEWAY_COUNTER_PIVOT_SQL = _COUNTERS_SQL + f"""
SELECT GatewayObjectId,
       avg(Average) FILTER (WHERE CounterName = 'SystemCPUPercent') AS SystemCPUPercent,
       avg(Average) FILTER (WHERE CounterName = 'SystemMEMUsedPercent') AS SystemMEMUsedPercent
FROM c
WHERE TimeGenerated >= {AS_OF} - INTERVAL 24 HOURS AND TimeGenerated <= {AS_OF}
  AND CounterName IN ('SystemCPUPercent', 'SystemMEMUsedPercent')
GROUP BY GatewayObjectId
"""

ALERT_SUSTAINED_LOAD_SQL = _COUNTERS_SQL + f""",
base AS (SELECT * FROM c WHERE Average IS NOT NULL AND AggregationStartTimeUTC IS NOT NULL),
cpu AS (
    SELECT GatewayObjectId,
           make_timestamp((epoch_us(AggregationStartTimeUTC) // {_FIVE_MIN_US}) * {_FIVE_MIN_US} - k * {_FIVE_MIN_US}) AS s,
           AggregationStartTimeUTC AS a, Average
    FROM base, unnest([0, 1]) AS t(k) WHERE CounterName = 'SystemCPUPercent'
),
mem AS (
    SELECT GatewayObjectId,
           make_timestamp((epoch_us(AggregationStartTimeUTC) // {_FIVE_MIN_US}) * {_FIVE_MIN_US}) AS s, Average
    FROM base WHERE CounterName = 'SystemMEMUsedPercent'
)
SELECT GatewayObjectId, 'cpu' AS Rule, s AS WindowStart, s + INTERVAL 10 MINUTES AS WindowEnd, min(Average) AS MinAverage
FROM cpu GROUP BY GatewayObjectId, s
HAVING count(*) FILTER (WHERE a = s) > 0 AND count(*) FILTER (WHERE a = s + INTERVAL 5 MINUTES) > 0 AND min(Average) > 80
UNION ALL
SELECT GatewayObjectId, 'memory', s, s + INTERVAL 5 MINUTES, min(Average) FROM mem
GROUP BY GatewayObjectId, s HAVING min(Average) > 90
"""

GATEWAY_LOG_COUNTS_SQL = f"""
WITH allrows AS (
    SELECT TimeGenerated, LogType FROM ({GATEWAY_QUERY_EXECUTIONS_SQL})
    UNION ALL SELECT TimeGenerated, LogType FROM ({GATEWAY_QUERY_STARTS_SQL})
    UNION ALL SELECT TimeGenerated, LogType FROM ({GATEWAY_COUNTERS_SQL})
)
SELECT LogType, count(*) AS RecordCount FROM allrows
WHERE TimeGenerated >= {AS_OF} - INTERVAL 1 HOUR AND TimeGenerated <= {AS_OF} GROUP BY LogType
"""

GATEWAY_COSTLY_QUERIES_SQL = f"""
WITH s AS (
    SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(QueryTextDecoded, '''[^'']*''', '?', 'g'), '[0-9]+', '?', 'g'),
                                  '[ \\t\\r\\n]+', ' ', 'g')) AS Shape
    FROM ({GATEWAY_QUERY_STARTS_SQL})
),
x AS (SELECT *, true AS run FROM ({GATEWAY_QUERY_EXECUTIONS_SQL}))
SELECT s.DataSource, s.Shape, count(*) AS Queries, count(*) FILTER (WHERE x.run IS NULL) AS Unfinished,
       count(*) FILTER (WHERE NOT x.Success) AS Failed, sum(x.QueryExecutionDuration) AS TotalDuration,
       max(x.QueryExecutionDuration) AS MaxDuration, max(s.QueryExecutionStartTimeUTC) AS LastStart
FROM s LEFT JOIN x ON x.QueryTrackingId = s.QueryTrackingId AND s.QueryTrackingId <> '' GROUP BY ALL
"""
