"""Load of capacities over time: runs carried at once, and runs around workload changes.

Both reports need running totals per capacity, which ``running_totals`` takes hour
by hour, so a capacity that carries most runs is spread over as many tasks as it
has busy hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.running import running_totals
from opslens.operators.capacity import INGEST_CAPACITY_WORKLOADS_SQL, workload_rows
from opslens.operators.runs import LATEST_RUN_STATUS_SQL, latest_run_status
from opslens.sources.catalog import workspace_directory

HOUR = dt.timedelta(hours=1)


def capacity_runs(pages: DataFrame) -> DataFrame:
    """The latest state of every run with a start, with the capacity that its workspace has now."""
    places = workspace_directory(pages, latest_call_only=True).select("WorkspaceId", "CapacityId").filter("CapacityId IS NOT NULL")
    return latest_run_status(pages).filter("StartTime IS NOT NULL").join(places, "WorkspaceId")


def capacity_concurrency(pages: DataFrame) -> DataFrame:
    """Per capacity and hour: runs started, most runs active at once, and minutes of run time.

    A run is active from its start up to its end, or to the last poll that saw it in
    progress. Hours without any active run have no row.
    """
    end = F.coalesce("EndTime", F.when(F.lower("Status") == "inprogress", F.col("LastSeen")))
    runs = capacity_runs(pages).withColumn("End", end).filter("End > StartTime")
    changes = runs.select("CapacityId", F.inline(F.array(
        F.struct(F.col("StartTime").alias("At"), F.lit(1).alias("Active"), F.lit(1).alias("Started")),
        F.struct(F.col("End").alias("At"), F.lit(-1).alias("Active"), F.lit(0).alias("Started")))))
    hour = F.date_trunc("hour", "At")
    opening = changes.select("CapacityId", hour.alias("At"), F.lit(0).alias("Active"), F.lit(0).alias("Started")).distinct()
    instants = changes.unionByName(opening).groupBy("CapacityId", "At").agg(F.sum("Active").alias("Active"), F.sum("Started").alias("Started"))

    active = running_totals(instants, ["CapacityId"], ["At"], ["Active"], block=hour).withColumn("Hour", hour)
    until = F.coalesce(F.lead("At").over(Window.partitionBy("CapacityId", "Hour").orderBy("At")), F.col("Hour") + F.lit(HOUR))
    hours = active.withColumn("Time", F.col("Active") * (F.unix_micros(until) - F.unix_micros("At"))).groupBy("CapacityId", "Hour").agg(
        F.sum("Started").alias("Started"), F.max("Active").alias("PeakRuns"), F.sum("Time").alias("Time"),
        F.max_by("Active", "At").alias("Left"))

    # Nothing starts or ends in the hours between: the runs left over fill each of them.
    following = F.lead("Hour").over(Window.partitionBy("CapacityId").orderBy("Hour"))
    gaps = hours.withColumn("Next", following).filter((F.col("Left") > 0) & (F.col("Next") > F.col("Hour") + F.lit(HOUR)))
    quiet = gaps.select("CapacityId", F.explode(F.sequence(F.col("Hour") + F.lit(HOUR), F.col("Next") - F.lit(HOUR), F.lit(HOUR))).alias("Hour"),
                        F.lit(0).cast("long").alias("Started"), F.col("Left").alias("PeakRuns"), (F.col("Left") * 3_600_000_000).alias("Time"))
    return hours.drop("Left").unionByName(quiet).filter("PeakRuns > 0").select(
        "CapacityId", "Hour", "Started", "PeakRuns", (F.col("Time") / 60_000_000).alias("RunMinutes"))


def workload_change_impact(pages: DataFrame, *, hours: float = 24) -> DataFrame:
    """Every change of a capacity workload's state, with runs and failures in the ``hours`` before and after it.

    Runs of a stretch are the difference of running totals at its two ends, so no
    change is ever paired with runs.
    """
    polls = Window.partitionBy("CapacityId", "WorkloadName").orderBy("TimeGenerated", "page_id", "Position")
    states = workload_rows(pages).withColumns({"OldState": F.lag("WorkloadState").over(polls), "_poll": F.row_number().over(polls)})
    changes = states.filter((F.col("_poll") > 1) & ~F.col("OldState").eqNullSafe(F.col("WorkloadState"))).select(
        "CapacityId", F.struct("WorkloadName", F.col("TimeGenerated").alias("ChangedAt"), "OldState",
                               F.col("WorkloadState").alias("NewState")).alias("Change"))
    width = F.make_dt_interval(secs=F.lit(float(hours) * 3600))
    at = F.col("Change.ChangedAt")
    none = F.lit(0).alias("Runs"), F.lit(0).alias("Failed")
    points = changes.select("CapacityId", "Change", F.posexplode(F.array(at - width, at, at + width)).alias("Edge", "At"),
                            F.lit(0).alias("IsRun"), *none)
    status = F.lower("Status")
    runs = capacity_runs(pages).filter(status.isin("completed", "failed")).groupBy("CapacityId", F.col("StartTime").alias("At")).agg(
        F.count(F.lit(1)).alias("Runs"), F.count_if(status == "failed").alias("Failed")).withColumn("IsRun", F.lit(1))
    # A point comes before the runs of its own instant: they belong to the stretch that begins there.
    both = points.unionByName(runs, allowMissingColumns=True)
    totals = running_totals(both, ["CapacityId"], ["At", "IsRun"], ["Runs", "Failed"], block=F.date_trunc("hour", "At")).filter("IsRun = 0")

    def between(column, start, end):
        return F.sum(F.when(F.col("Edge") == end, F.col(column)).when(F.col("Edge") == start, -F.col(column)).otherwise(0))

    return totals.groupBy("CapacityId", "Change").agg(
        between("Runs", 0, 1).alias("RunsBefore"), between("Failed", 0, 1).alias("FailedBefore"),
        between("Runs", 1, 2).alias("RunsAfter"), between("Failed", 1, 2).alias("FailedAfter"),
    ).select("CapacityId", "Change.*", "RunsBefore", "FailedBefore", "RunsAfter", "FailedAfter")


# ----------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the landed tables.

_CAPACITY_RUNS_SQL = f"""
WITH status AS ({LATEST_RUN_STATUS_SQL}),
places AS (
    SELECT json_extract_string(e.rec, '$.id') AS WorkspaceId, json_extract_string(e.rec, '$.capacityId') AS CapacityId
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) AS e(rec)
    WHERE p.endpoint = 'workspaces' AND p.http_status = 200
      AND p.request_id = (SELECT request_id FROM api_pages WHERE endpoint = 'workspaces' AND http_status = 200
                          ORDER BY fetched_at DESC, page_id DESC LIMIT 1)
),
runs AS (
    SELECT s.*, p.CapacityId FROM status s JOIN places p ON p.WorkspaceId = s.WorkspaceId
    WHERE s.StartTime IS NOT NULL AND p.CapacityId IS NOT NULL
)"""

CAPACITY_CONCURRENCY_SQL = _CAPACITY_RUNS_SQL + """,
spans AS (
    SELECT CapacityId, StartTime AS s, coalesce(EndTime, CASE WHEN lower(Status) = 'inprogress' THEN LastSeen END) AS e FROM runs
),
cut AS (
    SELECT CapacityId, h AS Hour, s, greatest(s, h) AS a, least(e, h + INTERVAL 1 HOUR) AS b
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS h FROM spans WHERE e > s) WHERE h < e
)
SELECT CapacityId, Hour, count(*) FILTER (WHERE s >= Hour) AS Started,
       max((SELECT count(*) FROM cut o WHERE o.CapacityId = c.CapacityId AND o.Hour = c.Hour AND o.a <= c.a AND o.b > c.a)) AS PeakRuns,
       sum(epoch_us(b) - epoch_us(a)) / 60000000.0 AS RunMinutes
FROM cut c GROUP BY ALL
"""

WORKLOAD_CHANGE_IMPACT_SQL = _CAPACITY_RUNS_SQL + f""",
states AS (
    SELECT *, lag(WorkloadState) OVER w AS OldState, row_number() OVER w AS poll
    FROM ({INGEST_CAPACITY_WORKLOADS_SQL}) WINDOW w AS (PARTITION BY CapacityId, WorkloadName ORDER BY TimeGenerated)
),
near AS (
    SELECT s.CapacityId, s.WorkloadName, s.TimeGenerated AS ChangedAt, s.OldState, s.WorkloadState AS NewState,
           r.RunId, r.StartTime < s.TimeGenerated AS before, lower(r.Status) = 'failed' AS failed
    FROM states s LEFT JOIN runs r ON r.CapacityId = s.CapacityId AND lower(r.Status) IN ('completed', 'failed')
         AND r.StartTime >= s.TimeGenerated - INTERVAL 24 HOURS AND r.StartTime < s.TimeGenerated + INTERVAL 24 HOURS
    WHERE s.poll > 1 AND s.OldState IS DISTINCT FROM s.WorkloadState
)
SELECT CapacityId, WorkloadName, ChangedAt, OldState, NewState,
       count(RunId) FILTER (WHERE before), count(RunId) FILTER (WHERE before AND failed),
       count(RunId) FILTER (WHERE NOT before), count(RunId) FILTER (WHERE NOT before AND failed)
FROM near GROUP BY ALL
"""
