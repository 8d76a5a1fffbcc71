"""Collection coverage: whether the platform's own workspace monitoring is on,
and which of the nine data sources each collection strategy collects.

The decisions are tables over the whole fleet: the monitoring status per
workspace comes from probes and item scans, and it is joined to a fixed
21-row rule table (broadcast; its size never grows with the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.functions.reference_sql import AS_OF, utc
from opslens.functions.values import vget
from opslens.operators.inventory import latest_page_per
from opslens.sources.catalog import item_listing, latest_call
from opslens.sources.pages import listing_records

# The nine data sources a monitoring cycle can collect.
DATA_SOURCES = [
    "pipeline_execution",
    "dataflow_execution",
    "user_activity",
    "dataset_refresh",
    "capacity_utilization",
    "onelake_storage",
    "spark_jobs",
    "notebooks",
    "git_integration",
]

STRATEGIES = ["full", "auto", "complement", "minimal"]

# Sources the minimal strategy keeps.
MINIMAL_SOURCES = ["pipeline_execution", "dataflow_execution", "capacity_utilization"]

# Sources that the platform's own monitoring records too, those that only runs tell about, and those worth adding to it.
SHARED_SOURCES = ["user_activity", "dataset_refresh", "dataset_metadata"]
OWN_SOURCES = ["pipeline_execution", "dataflow_execution", "capacity_utilization"]
ADDED_SOURCES = ["eventhouse_operations", "lakehouse_operations", "gateway_health"]

# Monitoring status and sources: collect or not, the reason, how, where to find the data otherwise, conflict level.
_RULE_GROUPS = [
    ("on", SHARED_SOURCES, False, "already in workspace monitoring", None, "read the monitoring eventhouse", "high"),
    ("on", OWN_SOURCES, True, "missing in workspace monitoring", "as before", None, "none"),
    ("on", ADDED_SOURCES, True, "adds detail to workspace monitoring", "with more detail", None, "none"),
    ("off", SHARED_SOURCES + OWN_SOURCES, True, "nothing else records it", "everything", None, "none"),
    ("unknown", SHARED_SOURCES, False, "may be recorded twice", "wait for a known status", None, "unknown"),
    ("unknown", OWN_SOURCES, True, "never recorded twice", "as before", None, "none"),
]
RULES = [(status, source, *rule) for status, sources, *rule in _RULE_GROUPS for source in sources]

_RULE_SCHEMA = (
    "Status string, DataSource string, Collect boolean, Reason string, Strategy string, "
    "Alternative string, ConflictLevel string"
)


def rules_table(spark) -> DataFrame:
    return spark.createDataFrame(RULES, _RULE_SCHEMA)


def detect_native_monitoring(pages: DataFrame, *, as_of, default_retention_days: int = 30) -> DataFrame:
    """Per workspace: native monitoring on, off or unknown, by probe, else by scanning items.

    A 200 probe means on and a 404 off. Otherwise the latest items listing is
    scanned for an eventhouse whose name mentions "monitor" (any case). If that
    call failed or there is none, the status is unknown: an older listing may
    name an eventhouse that is gone.
    """
    ws = listing_records(pages, "workspaces").select(vget("v", "id").alias("workspace_id")).filter(
        F.col("workspace_id").isNotNull()
    ).distinct()
    probe = latest_page_per(pages, "monitoring_probe", ["workspace_id"], as_of=as_of).select(
        "workspace_id",
        F.col("http_status").alias("_probe_status"),
        vget("v", "eventhouseId").alias("_probe_eh"),
        vget("v", "retentionDays", "int").alias("_probe_days"),
    )
    items = item_listing(pages, as_of=as_of, or_failure=True)
    # A listing may be empty; that it was answered shows in the call, not in its items.
    listed = latest_call(pages, "items", as_of=as_of, or_failure=True).select("workspace_id").distinct().withColumn(
        "_listed", F.lit(True))
    is_monitor = (F.lower(F.col("type")) == "eventhouse") & F.lower(F.col("displayName")).contains("monitor")
    # The first monitoring eventhouse of each listing in response order (min_by skips non-matches).
    scan = items.groupBy("workspace_id").agg(
        F.min_by(F.when(is_monitor, F.col("id")), F.when(is_monitor, F.struct("page_no", "Position"))).alias("_scan_eh"),
    )
    out = ws.join(probe, "workspace_id", "left").join(listed, "workspace_id", "left").join(scan, "workspace_id", "left")
    st = F.col("_probe_status")
    by_probe = st.isin(200, 404)
    status = (
        F.when(st == 200, F.lit("on"))
        .when(st == 404, F.lit("off"))
        .when(F.col("_scan_eh").isNotNull(), F.lit("on"))
        .when(F.col("_listed"), F.lit("off"))
        .otherwise(F.lit("unknown"))
    )
    method = F.when(by_probe, F.lit("probe")).when(F.col("_listed"), F.lit("items_scan"))
    return out.select(
        F.col("workspace_id").alias("WorkspaceId"),
        status.alias("Status"),
        method.alias("Method"),
        F.when(st == 200, F.col("_probe_eh")).when(~by_probe | st.isNull(), F.col("_scan_eh")).alias("EventhouseId"),
        F.when(st == 200, F.coalesce("_probe_days", F.lit(default_retention_days))).cast("int").alias("RetentionDays"),
    )


def coverage_recommendations(status: DataFrame) -> DataFrame:
    """Per workspace and rule: collect flag, reason, strategy, alternative and conflict level."""
    rules = F.broadcast(rules_table(status.sparkSession))
    return status.select("WorkspaceId", "Status").join(rules, on="Status", how="inner").select(
        "WorkspaceId", "Status", "DataSource", "Collect", "Reason", "Strategy", "Alternative", "ConflictLevel"
    )


def collection_decisions(status: DataFrame, *, strategy: str = "auto") -> DataFrame:
    """Per workspace and each of the nine sources: does the strategy collect it?

    An unknown strategy name counts as ``auto``. Under ``auto`` a source with
    no rule is collected; under ``complement`` only conflict level ``none``
    is collected, so a source with no rule is skipped.
    """
    strategy = (strategy or "auto").lower()
    if strategy not in STRATEGIES:
        strategy = "auto"
    spark = status.sparkSession
    rules = F.broadcast(rules_table(spark))
    grid = status.select(
        "WorkspaceId", "Status", F.explode(F.array(*[F.lit(s) for s in DATA_SOURCES])).alias("DataSource")
    )
    d = grid.join(rules, on=["Status", "DataSource"], how="left")
    if strategy == "full":
        collect, reason = F.lit(True), F.lit("full collects every source")
    elif strategy == "complement":
        collect, reason = F.coalesce(F.col("ConflictLevel"), F.lit("unknown")) == "none", F.lit("complement collects what nothing else may record")
    elif strategy == "minimal":
        collect, reason = F.col("DataSource").isin(*MINIMAL_SOURCES), F.lit("minimal collects runs and capacities")
    else:
        collect = F.coalesce(F.col("Collect"), F.lit(True))
        reason = F.coalesce(F.col("Reason"), F.lit("no rule speaks against it"))
    return d.select(
        "WorkspaceId", "Status", F.lit(strategy).alias("Strategy"), "DataSource", collect.alias("Collect"),
        reason.alias("Reason"), F.coalesce(F.col("ConflictLevel"), F.lit("unknown")).alias("ConflictLevel"),
    )


def strategy_comparison(status: DataFrame) -> DataFrame:
    """Per workspace and strategy: sources collected out of the nine.

    What a strategy collects depends on the status alone, so the rules are
    counted once per status and strategy and those twelve rows are joined.
    """
    rules = {(status_name, source): (collect, conflict) for status_name, source, collect, _, _, _, conflict in RULES}
    decisions = {
        "full": lambda rule, source: True,
        "auto": lambda rule, source: rule is None or rule[0],
        "complement": lambda rule, source: rule is not None and rule[1] == "none",
        "minimal": lambda rule, source: source in MINIMAL_SOURCES,
    }
    total = len(DATA_SOURCES)
    counts = []
    for name in dict.fromkeys(rule[0] for rule in RULES):
        for strategy in STRATEGIES:
            n = sum(decisions[strategy](rules.get((name, source)), source) for source in DATA_SOURCES)
            counts.append((name, strategy, n, total, total - n))
    table = status.sparkSession.createDataFrame(counts, "Status string, Strategy string, Collected int, Total int, Skipped int")
    return status.select("WorkspaceId", "Status").join(F.broadcast(table), "Status").select(
        "WorkspaceId", "Status", "Strategy", "Collected", "Total", "Skipped")


# ----------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the landed tables.

DETECT_NATIVE_MONITORING_SQL = f"""
WITH ws AS (
    SELECT DISTINCT json_extract_string(e.rec, '$.id') AS WorkspaceId FROM api_pages p,
           unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) AS e(rec)
    WHERE p.endpoint = 'workspaces' AND p.http_status = 200 AND json_extract_string(e.rec, '$.id') IS NOT NULL
),
probe AS (
    SELECT workspace_id, http_status, body FROM api_pages
    WHERE endpoint = 'monitoring_probe' AND {utc('fetched_at')} <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY fetched_at DESC, page_id DESC) = 1
),
calls AS (
    SELECT workspace_id, request_id, max(fetched_at) AS f, max(page_id) AS p, bool_and(http_status = 200) AS ok FROM api_pages
    WHERE endpoint = 'items' AND {utc('fetched_at')} <= {AS_OF} GROUP BY ALL
),
latest AS (
    SELECT * FROM (SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY f DESC, p DESC) = 1) WHERE ok
),
scan AS (
    SELECT p.workspace_id, json_extract_string(e.rec, '$.id') AS id FROM api_pages p
    JOIN latest l ON l.workspace_id = p.workspace_id AND l.request_id = p.request_id,
         unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'items' AND p.http_status = 200
      AND lower(json_extract_string(e.rec, '$.type')) = 'eventhouse'
      AND contains(lower(json_extract_string(e.rec, '$.displayName')), 'monitor')
    QUALIFY row_number() OVER (PARTITION BY p.workspace_id ORDER BY p.page_no, e.pos) = 1
)
SELECT ws.WorkspaceId,
       CASE WHEN probe.http_status = 200 THEN 'on' WHEN probe.http_status = 404 THEN 'off'
            WHEN scan.id IS NOT NULL THEN 'on' WHEN latest.workspace_id IS NOT NULL THEN 'off' ELSE 'unknown' END AS Status,
       CASE WHEN probe.http_status IN (200, 404) THEN 'probe' WHEN latest.workspace_id IS NOT NULL THEN 'items_scan' END AS Method,
       CASE WHEN probe.http_status = 200 THEN json_extract_string(probe.body, '$.eventhouseId')
            WHEN probe.http_status = 404 THEN NULL ELSE scan.id END AS EventhouseId,
       CASE WHEN probe.http_status = 200
            THEN CAST(coalesce(TRY_CAST(json_extract(probe.body, '$.retentionDays') AS INTEGER), 30) AS INTEGER) END
           AS RetentionDays
FROM ws LEFT JOIN probe ON probe.workspace_id = ws.WorkspaceId
LEFT JOIN latest ON latest.workspace_id = ws.WorkspaceId
LEFT JOIN scan ON scan.workspace_id = ws.WorkspaceId
"""

STRATEGY_COMPARISON_SQL = f"""
WITH st AS ({DETECT_NATIVE_MONITORING_SQL}),
m AS (
    SELECT * FROM (VALUES ('full', 'on', 9), ('full', 'off', 9), ('full', 'unknown', 9),
                          ('auto', 'on', 7), ('auto', 'off', 9), ('auto', 'unknown', 7),
                          ('complement', 'on', 3), ('complement', 'off', 5), ('complement', 'unknown', 3),
                          ('minimal', 'on', 3), ('minimal', 'off', 3), ('minimal', 'unknown', 3)) AS t(Strategy, Status, Collected)
)
SELECT st.WorkspaceId, st.Status, m.Strategy, m.Collected, 9 AS Total, 9 - m.Collected AS Skipped
FROM st JOIN m ON m.Status = st.Status
"""
