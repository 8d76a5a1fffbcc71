"""Capacity workload snapshots and the reports over them.

Each poll of a capacity lists its workloads with state and memory cap; the
snapshot table keeps every poll. Reports are filters, hash aggregates,
``max_by`` picks of the newest row per key, and a bounded ``lag`` for state
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.reference_sql import AS_OF, utc
from opslens.functions.timefmt import as_timestamp
from opslens.functions.values import vget
from opslens.operators.runs import INGEST_DATAPIPE_RUNS_SQL, in_window, ingest_datapipe_runs
from opslens.sources.catalog import latest_by
from opslens.sources.pages import listing_records

_COLS = ["TimeGenerated", "CapacityId", "WorkloadName", "WorkloadState", "MaxMemoryPercentage"]
_ORDER = ("TimeGenerated", "page_id", "Position")


def workload_rows(pages: DataFrame) -> DataFrame:
    """Snapshot rows with their source page id and position kept for tie-breaks."""
    r = listing_records(pages, "capacity_workloads")
    return r.select(
        F.col("fetched_at").alias("TimeGenerated"),
        F.col("parent_id").alias("CapacityId"),
        vget("v", "name").alias("WorkloadName"),
        vget("v", "state").alias("WorkloadState"),
        vget("v", "maxMemoryPercentageSetByUser", "double").alias("MaxMemoryPercentage"),
        "page_id",
        "Position",
    )


def ingest_capacity_workloads(pages: DataFrame) -> DataFrame:
    """One row per capacity, poll and workload: state and memory cap (0 stays 0)."""
    return workload_rows(pages).select(*_COLS)


def _upto(df: DataFrame, as_of) -> DataFrame:
    return df.filter(F.col("TimeGenerated") <= as_timestamp(as_of))


def high_memory_workloads(pages: DataFrame, *, as_of) -> DataFrame:
    """Snapshots whose memory cap is above 50 percent."""
    w = _upto(ingest_capacity_workloads(pages), as_of)
    return w.filter(F.col("MaxMemoryPercentage") > 50)


def enabled_workload_rows(pages: DataFrame, *, as_of) -> DataFrame:
    """Enabled snapshot rows per capacity (each poll counts)."""
    w = _upto(ingest_capacity_workloads(pages), as_of).filter(F.col("WorkloadState") == "Enabled")
    return w.groupBy("CapacityId").agg(F.count(F.lit(1)).alias("EnabledRows"))


def enabled_workloads(pages: DataFrame, *, as_of) -> DataFrame:
    """Distinct workloads ever seen enabled per capacity (exact)."""
    w = _upto(ingest_capacity_workloads(pages), as_of).filter(F.col("WorkloadState") == "Enabled")
    return w.groupBy("CapacityId").agg(F.count_distinct("WorkloadName").alias("EnabledWorkloads"))


def enabled_workloads_approx(pages: DataFrame, *, as_of, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct enabled workloads per capacity.

    The sketch is fixed-size per group, so very wide fleets aggregate in
    bounded memory; the set of capacities itself is exact.
    """
    w = _upto(ingest_capacity_workloads(pages), as_of).filter(F.col("WorkloadState") == "Enabled")
    return w.groupBy("CapacityId").agg(
        F.approx_count_distinct("WorkloadName", rsd=rsd).cast("long").alias("EnabledWorkloadsApprox")
    )


def workload_state_counts(pages: DataFrame, *, as_of) -> DataFrame:
    """Snapshot rows per workload name and state; NULLs form their own groups."""
    w = _upto(ingest_capacity_workloads(pages), as_of)
    return w.groupBy("WorkloadName", "WorkloadState").agg(F.count(F.lit(1)).alias("Rows"))


def capacities_with_workload(pages: DataFrame, *, as_of, workload: str = "Dataflows") -> DataFrame:
    """Capacities with the named workload enabled in any snapshot."""
    w = _upto(ingest_capacity_workloads(pages), as_of)
    w = w.filter((F.col("WorkloadName") == workload) & (F.col("WorkloadState") == "Enabled"))
    return w.select("CapacityId").distinct()


def latest_workload_state(pages: DataFrame, *, as_of, window: str = "1 day") -> DataFrame:
    """Newest state and memory cap per capacity and workload, over one day or all time."""
    w = _upto(workload_rows(pages), as_of)
    if window != "all":
        w = w.filter(F.col("TimeGenerated") > as_timestamp(as_of) - F.expr("INTERVAL 24 HOURS"))
    picked = latest_by(w.select(*_COLS, "page_id", "Position"), ["CapacityId", "WorkloadName"], order=_ORDER)
    return picked.select("CapacityId", "WorkloadName", "WorkloadState", "MaxMemoryPercentage", "TimeGenerated")


def latest_high_memory(pages: DataFrame, *, as_of) -> DataFrame:
    """Newest snapshot among those with memory cap above 50, per capacity and workload.

    The filter runs first, so the picked row may not be the current one.
    """
    w = _upto(workload_rows(pages), as_of).filter(F.col("MaxMemoryPercentage") > 50)
    picked = latest_by(w.select(*_COLS, "page_id", "Position"), ["CapacityId", "WorkloadName"], order=_ORDER)
    return picked.select("CapacityId", "WorkloadName", "MaxMemoryPercentage", "TimeGenerated")


def recent_workloads(pages: DataFrame, *, as_of, n: int = 20) -> DataFrame:
    """The newest ``n`` snapshot rows of the 24 hours before ``as_of``."""
    w = ingest_capacity_workloads(pages)
    w = w.filter(in_window(F.col("TimeGenerated"), as_of, minutes=24 * 60, lower_inclusive=False))
    return w.orderBy(
        F.col("TimeGenerated").desc(), F.col("CapacityId").asc_nulls_last(), F.col("WorkloadName").asc_nulls_last()
    ).limit(n)


def workload_history(pages: DataFrame, *, as_of, days: int = 7) -> DataFrame:
    """Seven days of workload states, flagging rows whose state differs from the previous poll.

    The previous poll may lie before the window, so each key's last row
    before the window joins the window rows; the ``lag`` then runs over a
    set bounded by the window, not over the whole history.
    """
    rows = workload_rows(pages)
    hi = as_timestamp(as_of)
    lo = hi - F.make_dt_interval(days=F.lit(days))
    inside = rows.filter((F.col("TimeGenerated") > lo) & (F.col("TimeGenerated") <= hi)).withColumn("_in", F.lit(True))
    before = rows.filter(F.col("TimeGenerated") <= lo)
    prior = latest_by(before, ["CapacityId", "WorkloadName"], order=_ORDER).withColumn("_in", F.lit(False))
    both = inside.unionByName(prior)
    w = Window.partitionBy("CapacityId", "WorkloadName").orderBy("TimeGenerated", "page_id", "Position")
    prev = F.lag("WorkloadState").over(w)
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    flagged = both.withColumn("Changed", ~has_prev | ~prev.eqNullSafe(F.col("WorkloadState")))
    return flagged.filter("_in").select("TimeGenerated", "CapacityId", "WorkloadName", "WorkloadState", "Changed")


def capacity_vs_datapipe_runs(pages: DataFrame, *, as_of) -> DataFrame:
    """Enabled workload snapshots of the last day beside that hour's pipeline-run count.

    Both sides are binned to the UTC hour; the run side is a count per hour
    (at most 24 rows), so the join broadcasts it.
    """
    in_day = in_window(F.col("TimeGenerated"), as_of, minutes=24 * 60, lower_inclusive=False)
    left = ingest_capacity_workloads(pages).filter(in_day & (F.col("WorkloadState") == "Enabled"))
    runs = ingest_datapipe_runs(pages, as_of=as_of, lookback_hours=24).filter(in_day)
    per_hour = runs.groupBy(F.date_trunc("hour", "TimeGenerated").alias("Hour")).agg(
        F.count(F.lit(1)).alias("PipelineRuns")
    )
    left = left.withColumn("Hour", F.date_trunc("hour", "TimeGenerated"))
    return left.join(F.broadcast(per_hour), on="Hour", how="inner").select(
        "Hour", "TimeGenerated", "CapacityId", "WorkloadName", "MaxMemoryPercentage", "PipelineRuns"
    )


# ----------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the landed tables (views named
# after the tables); the tests compare each query with its statement.

_ROWS_SQL = f"""
WITH pages AS (
    SELECT * FROM api_pages
    WHERE endpoint = 'capacity_workloads' AND http_status = 200 AND json_valid(body)
      AND json_type(body, '$.value') = 'ARRAY'
),
rows AS (
    SELECT {utc('p.fetched_at')} AS TimeGenerated, p.parent_id AS CapacityId, p.page_id, e.pos AS Position,
           json_extract_string(e.rec, '$.name') AS WorkloadName,
           json_extract_string(e.rec, '$.state') AS WorkloadState,
           TRY_CAST(json_extract(e.rec, '$.maxMemoryPercentageSetByUser') AS DOUBLE) AS MaxMemoryPercentage
    FROM pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
)
"""

INGEST_CAPACITY_WORKLOADS_SQL = _ROWS_SQL + """
SELECT TimeGenerated, CapacityId, WorkloadName, WorkloadState, MaxMemoryPercentage FROM rows
"""

HIGH_MEMORY_WORKLOADS_SQL = _ROWS_SQL + f"""
SELECT TimeGenerated, CapacityId, WorkloadName, WorkloadState, MaxMemoryPercentage FROM rows
WHERE MaxMemoryPercentage > 50 AND TimeGenerated <= {AS_OF}
"""

ENABLED_WORKLOAD_ROWS_SQL = _ROWS_SQL + f"""
SELECT CapacityId, count(*) AS EnabledRows FROM rows
WHERE WorkloadState = 'Enabled' AND TimeGenerated <= {AS_OF} GROUP BY CapacityId
"""

ENABLED_WORKLOADS_SQL = _ROWS_SQL + f"""
SELECT CapacityId, count(DISTINCT WorkloadName) AS EnabledWorkloads FROM rows
WHERE WorkloadState = 'Enabled' AND TimeGenerated <= {AS_OF} GROUP BY CapacityId
"""

WORKLOAD_STATE_COUNTS_SQL = _ROWS_SQL + f"""
SELECT WorkloadName, WorkloadState, count(*) AS Rows FROM rows
WHERE TimeGenerated <= {AS_OF} GROUP BY WorkloadName, WorkloadState
"""

CAPACITIES_WITH_WORKLOAD_SQL = _ROWS_SQL + f"""
SELECT DISTINCT CapacityId FROM rows
WHERE TimeGenerated <= {AS_OF} AND WorkloadName = 'Dataflows' AND WorkloadState = 'Enabled'
"""

LATEST_WORKLOAD_STATE_SQL = _ROWS_SQL + f"""
SELECT CapacityId, WorkloadName, WorkloadState, MaxMemoryPercentage, TimeGenerated FROM rows
WHERE TimeGenerated <= {AS_OF} AND TimeGenerated > {AS_OF} - INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY CapacityId, WorkloadName
                           ORDER BY TimeGenerated DESC, page_id DESC, Position DESC) = 1
"""

LATEST_HIGH_MEMORY_SQL = _ROWS_SQL + f"""
SELECT CapacityId, WorkloadName, MaxMemoryPercentage, TimeGenerated FROM rows
WHERE TimeGenerated <= {AS_OF} AND MaxMemoryPercentage > 50
QUALIFY row_number() OVER (PARTITION BY CapacityId, WorkloadName
                           ORDER BY TimeGenerated DESC, page_id DESC, Position DESC) = 1
"""

RECENT_WORKLOADS_SQL = _ROWS_SQL + f"""
SELECT TimeGenerated, CapacityId, WorkloadName, WorkloadState, MaxMemoryPercentage FROM rows
WHERE TimeGenerated > {AS_OF} - INTERVAL 24 HOURS AND TimeGenerated <= {AS_OF}
ORDER BY TimeGenerated DESC, CapacityId ASC NULLS LAST, WorkloadName ASC NULLS LAST
LIMIT 20
"""

WORKLOAD_HISTORY_SQL = _ROWS_SQL + f""",
flagged AS (
    SELECT *, lag(WorkloadState) OVER w AS prev, lag(1) OVER w AS has_prev FROM rows
    WINDOW w AS (PARTITION BY CapacityId, WorkloadName ORDER BY TimeGenerated, page_id, Position)
)
SELECT TimeGenerated, CapacityId, WorkloadName, WorkloadState,
       (has_prev IS NULL OR prev IS DISTINCT FROM WorkloadState) AS Changed
FROM flagged
WHERE TimeGenerated > {AS_OF} - INTERVAL 7 DAYS AND TimeGenerated <= {AS_OF}
"""

CAPACITY_VS_DATAPIPE_RUNS_SQL = f"""
WITH caps AS ({INGEST_CAPACITY_WORKLOADS_SQL}),
runs AS ({INGEST_DATAPIPE_RUNS_SQL}),
per_hour AS (
    SELECT date_trunc('hour', TimeGenerated) AS Hour, count(*) AS PipelineRuns FROM runs
    WHERE TimeGenerated > {AS_OF} - INTERVAL 24 HOURS AND TimeGenerated <= {AS_OF} GROUP BY 1
)
SELECT date_trunc('hour', c.TimeGenerated) AS Hour, c.TimeGenerated, c.CapacityId, c.WorkloadName, c.MaxMemoryPercentage,
       h.PipelineRuns
FROM caps c JOIN per_hour h ON h.Hour = date_trunc('hour', c.TimeGenerated)
WHERE c.TimeGenerated > {AS_OF} - INTERVAL 24 HOURS AND c.TimeGenerated <= {AS_OF} AND c.WorkloadState = 'Enabled'
"""
