"""Run tables: job instances of pipelines, dataflows, semantic models,
notebooks and Spark job definitions, plus pipeline activity runs.

A job instance is polled every few hours with a lookback, so the same run
recurs: first in progress without an end, later final. Each run table keeps
one row per *version* (run id, status, raw end time); reports that need the
current state use :func:`latest_run_status`.

All jobs are declarative DataFrame plans: the item directory is a small
aggregate that AQE broadcasts at run time when it fits, and run records are
joined to it on (workspace, item).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.functions.reference_sql import AS_OF, iso_sql, utc
from opslens.functions.running import running_totals
from opslens.functions.timefmt import as_timestamp, duration_ms, parse_iso, strip_ws, to_datetime, to_iso, utc_date
from opslens.functions.values import nonblank, nonzero, vget, vkind, vpresent
from opslens.sources.catalog import item_catalog, item_listing, latest_by
from opslens.sources.pages import listing_records

DEFAULT_LOOKBACK_HOURS = 24


def job_instance_records(pages: DataFrame, *, as_of=None) -> DataFrame:
    """Records of 200 ``job_instances`` pages with their fields pulled out once."""
    r = listing_records(pages, "job_instances", as_of=as_of, raw=("failureReason",))
    return r.select(
        "workspace_id",
        "item_id",
        "page_id",
        "request_id",
        "fetched_at",
        "Position",
        vget("v", "id").alias("RunId"),
        vget("v", "itemId").alias("ItemId"),
        vget("v", "jobType").alias("JobType"),
        vpresent("v", "jobType").alias("_job_type_present"),
        vget("v", "invokeType").alias("InvokeType"),
        vget("v", "status").alias("Status"),
        vget("v", "rootActivityId").alias("RootActivityId"),
        vget("v", "startTimeUtc").alias("_start_raw"),
        vget("v", "endTimeUtc").alias("_end_raw"),
        F.col("raw.failureReason").alias("FailureReason"),
        vkind("v", "failureReason").alias("_failure_kind"),
        vget("v", "failureReason.errorCode").alias("_failure_code"),
        vget("v", "failureReason.message").alias("_failure_message"),
    ).withColumns({"StartTime": parse_iso("_start_raw"), "EndTime": parse_iso("_end_raw")})


def in_window(col, as_of, *, minutes: float | None, lower_inclusive: bool = True) -> F.Column:
    """``as_of - minutes <= col <= as_of`` (or ``<`` on the lower edge); no lower edge when minutes is 0/None."""
    hi = as_timestamp(as_of)
    cond = col.isNotNull() & (col <= hi)
    if minutes:
        lo = hi - F.make_dt_interval(secs=F.lit(float(minutes) * 60.0))
        cond = cond & ((col >= lo) if lower_inclusive else (col > lo))
    return cond


def fetched_since(pages: DataFrame, as_of, minutes: float | None) -> DataFrame:
    """Pages that may tell of a run inside a lookback: none is fetched before the run starts or ends."""
    if not minutes:
        return pages
    return pages.filter(F.col("fetched_at") >= as_timestamp(to_datetime(as_of) - dt.timedelta(minutes=minutes)))


def _allow(df: DataFrame, col: str, ids: Sequence[str] | None) -> DataFrame:
    ids = list(ids or [])
    return df.filter(F.col(col).isin(ids)) if ids else df


def _runs_of_type(pages: DataFrame, item_type: str, *, as_of, hours, workspaces, item_ids=()) -> DataFrame:
    """Runs of items of one type that started within ``hours`` before ``as_of``, joined to the item directory."""
    items = item_catalog(pages).filter(F.col("item_type") == item_type)
    minutes = (hours or 0) * 60
    recs = job_instance_records(fetched_since(pages, as_of, minutes)).filter(in_window(F.col("StartTime"), as_of, minutes=minutes))
    recs = _allow(_allow(recs, "workspace_id", workspaces), "item_id", item_ids)
    return recs.join(items.select("workspace_id", "item_id", "item_name"), on=["workspace_id", "item_id"], how="inner")


def _one_per_version(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge rows repeating a run version; the copy fetched last wins."""
    return latest_by(df, key, order=("fetched_at", "page_id", "Position"))


def _run_rows(pages, item_type, id_col, name_col, *, as_of, hours, workspaces, item_ids=()) -> DataFrame:
    j = _runs_of_type(pages, item_type, as_of=as_of, hours=hours, workspaces=workspaces, item_ids=item_ids)
    j = _one_per_version(
        j.select(
            "RunId", "Status", "_end_raw", "fetched_at", "page_id", "Position",
            "workspace_id", "item_id", "item_name", "ItemId", "JobType", "InvokeType",
            "StartTime", "EndTime", "RootActivityId", "FailureReason",
        ),
        ["RunId", "Status", "_end_raw"],
    )
    return j.select(
        F.coalesce("EndTime", "StartTime").alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("item_id").alias(id_col),
        F.col("item_name").alias(name_col),
        "RunId",
        "ItemId",
        "JobType",
        "InvokeType",
        "Status",
        "StartTime",
        "EndTime",
        duration_ms("StartTime", "EndTime").alias("DurationMs"),
        "RootActivityId",
        "FailureReason",
    )


def ingest_datapipe_runs(pages: DataFrame, *, as_of, lookback_hours: float | None = DEFAULT_LOOKBACK_HOURS,
                         workspaces: Sequence[str] = (), pipelines: Sequence[str] = ()) -> DataFrame:
    """Typed pipeline-run table: one row per run version of a DataPipeline item.

    ``workspaces`` and ``pipelines`` limit the table to those ids; empty means all.

    Runs come from job-instance pages of items listed as DataPipeline in the
    same workspace; the start must lie in ``[as_of - h, as_of]`` (a missing
    or junk start drops the run; ``h`` of 0 or None removes the lower edge).
    ``TimeGenerated`` is the end, else the start.
    """
    return _run_rows(pages, "DataPipeline", "PipelineId", "PipelineName",
                     as_of=as_of, hours=lookback_hours, workspaces=workspaces, item_ids=pipelines)


def ingest_dataflow_runs(pages: DataFrame, *, as_of, lookback_hours: float | None = DEFAULT_LOOKBACK_HOURS,
                         workspaces: Sequence[str] = (), dataflows: Sequence[str] = ()) -> DataFrame:
    """Typed dataflow-run table, as :func:`ingest_datapipe_runs` for Dataflow items."""
    return _run_rows(pages, "Dataflow", "DataflowId", "DataflowName",
                     as_of=as_of, hours=lookback_hours, workspaces=workspaces, item_ids=dataflows)


def recent_runs(pages: DataFrame, *, as_of, kind: str = "pipeline", n: int = 20) -> DataFrame:
    """The newest ``n`` pipeline (or dataflow) runs of the 24 hours before ``as_of``.

    Ordered by time descending, then run id and status; NULLs last. Spark
    plans this as a ``TakeOrderedAndProject``: each task keeps its own top n,
    so only ``n`` rows per partition reach the final merge.
    """
    if kind == "dataflow":
        runs, key = ingest_dataflow_runs(pages, as_of=as_of, lookback_hours=24), "DataflowId"
    else:
        runs, key = ingest_datapipe_runs(pages, as_of=as_of, lookback_hours=24), "PipelineId"
    recent = runs.filter(in_window(F.col("TimeGenerated"), as_of, minutes=24 * 60, lower_inclusive=False))
    return recent.orderBy(
        F.col("TimeGenerated").desc_nulls_last(), F.col("RunId").asc_nulls_last(), F.col("Status").asc_nulls_last()
    ).limit(n).select(
        "TimeGenerated", F.col(key).alias("ItemKey"), "Status", "RootActivityId", "FailureReason", "ItemId", "RunId"
    )


def union_records(pages: DataFrame, *, as_of, lookback_hours: float | None = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Pipeline and dataflow runs in one table, tagged by ``Kind``; no row merged or dropped."""
    pipe = ingest_datapipe_runs(pages, as_of=as_of, lookback_hours=lookback_hours).withColumn("Kind", F.lit("pipeline"))
    flow = ingest_dataflow_runs(pages, as_of=as_of, lookback_hours=lookback_hours).withColumn("Kind", F.lit("dataflow"))
    both = pipe.unionByName(flow, allowMissingColumns=True)
    return both.select(
        "Kind", "TimeGenerated", "WorkspaceId", "PipelineId", "PipelineName", "DataflowId", "DataflowName",
        "RunId", "ItemId", "JobType", "InvokeType", "Status", "StartTime", "EndTime", "DurationMs",
        "RootActivityId", "FailureReason",
    )


def latest_run_status(pages: DataFrame) -> DataFrame:
    """Current state of every run: its newest polled version across all job-instance pages.

    ``Polls`` counts the distinct calls whose pages contained the run. The
    item type comes from the latest items listing of the workspace.
    """
    recs = job_instance_records(pages).filter(F.col("RunId").isNotNull())
    # First one row per run and call, then the newest of them and their number,
    # so a run that was polled for long is never gathered in one place.
    payload = F.struct("workspace_id", "item_id", "Status", "StartTime", "EndTime", "fetched_at")
    order = F.struct("fetched_at", "page_id", "Position")
    per_call = recs.groupBy("RunId", "request_id").agg(F.max_by(payload, order).alias("_v"), F.max(order).alias("_o"))
    latest = per_call.groupBy("RunId").agg(
        F.max_by("_v", "_o").alias("_v"), F.count("request_id").alias("Polls"),
    ).select("RunId", "_v.*", "Polls")
    listing = item_listing(pages).select(
        F.col("workspace_id"), F.col("id").alias("item_id"), F.col("type").alias("ItemType"),
        "page_no", "Position",
    )
    types = latest_by(listing, ["workspace_id", "item_id"], order=("page_no", "Position")).drop("page_no", "Position")
    out = latest.join(types, on=["workspace_id", "item_id"], how="left")
    return out.select(
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("item_id").alias("ItemId"),
        "ItemType",
        "RunId",
        strip_ws("Status").alias("Status"),
        "StartTime",
        "EndTime",
        F.col("fetched_at").alias("LastSeen"),
        F.col("Polls").cast("long").alias("Polls"),
    )


def run_health_by_workspace(pages: DataFrame) -> DataFrame:
    """Daily run health per workspace and item type, on each run's latest state."""
    st = latest_run_status(pages).filter(F.col("StartTime").isNotNull())
    s = F.lower(F.col("Status"))
    g = st.groupBy("WorkspaceId", "ItemType", utc_date("StartTime").alias("Day")).agg(
        F.count(F.lit(1)).alias("Runs"),
        F.count_if(s == "completed").alias("Completed"),
        F.count_if(s == "failed").alias("Failed"),
        F.count_if(s.isin("inprogress", "notstarted")).alias("InProgress"),
    )
    denom = F.col("Completed") + F.col("Failed")
    return g.select(
        "WorkspaceId", "ItemType", "Day", "Runs", "Completed", "Failed", "InProgress",
        F.when(denom > 0, F.col("Failed") / denom).alias("FailureRate"),
    )


def slow_runs(pages: DataFrame, *, factor: float = 3.0) -> DataFrame:
    """Completed runs that took more than ``factor`` times the median duration of their item.

    The median is exact: the durations of an item are counted, and running totals
    over those counts show which durations stand in the middle.
    """
    duration = duration_ms("StartTime", "EndTime")
    done = latest_run_status(pages).filter(
        F.col("ItemId").isNotNull() & (F.lower("Status") == "completed") & (F.col("EndTime") >= F.col("StartTime"))
    ).select("WorkspaceId", "ItemId", "ItemType", "RunId", "StartTime", duration.alias("DurationMs"))
    item = ["WorkspaceId", "ItemId"]
    counts = done.groupBy(*item, "DurationMs").agg(F.count(F.lit(1)).alias("Upto"))
    # Blocks of neighbouring square roots: few of them, and few durations in each.
    ranked = running_totals(counts, item, ["DurationMs"], ["Upto"], block=F.floor(F.sqrt("DurationMs")))
    ranked = ranked.select(F.struct(*item).alias("_item"), "DurationMs", "Upto")
    total = ranked.groupBy("_item").agg(F.max("Upto").alias("Runs"))
    lower, upper = F.floor((F.col("Runs") + 1) / 2), F.floor(F.col("Runs") / 2) + 1
    usual = ranked.join(total, "_item").groupBy("_item", "Runs").agg(
        ((F.min(F.when(F.col("Upto") >= lower, F.col("DurationMs"))) + F.min(F.when(F.col("Upto") >= upper, F.col("DurationMs")))) / 2
         ).alias("UsualMs"))
    return done.withColumn("_item", F.struct(*item)).join(usual, "_item").filter(F.col("DurationMs") > factor * F.col("UsualMs")).select(
        "WorkspaceId", "ItemId", "ItemType", "RunId", "StartTime", "DurationMs", "UsualMs", "Runs")


def _refresh_rows(pages: DataFrame, *, as_of, lookback_minutes: float | None, workspaces=()):
    listing = item_listing(pages).filter(F.col("type") == "SemanticModel")
    items = latest_by(
        listing.select("workspace_id", F.col("id").alias("item_id"), F.col("displayName").alias("item_name"),
                       "page_no", "Position"),
        ["workspace_id", "item_id"], order=("page_no", "Position"),
    ).drop("page_no", "Position")
    recs = _allow(job_instance_records(fetched_since(pages, as_of, lookback_minutes)), "workspace_id", workspaces)
    j = recs.join(items, on=["workspace_id", "item_id"], how="inner")
    default_job = (~F.col("_job_type_present")) | (F.col("JobType") == "DefaultDatasetRefresh")
    j = j.filter(default_job)
    tg = F.coalesce("EndTime", "StartTime")
    j = j.filter(in_window(tg, as_of, minutes=lookback_minutes))
    return _one_per_version(
        j.select(
            "RunId", "Status", "_end_raw", "fetched_at", "page_id", "Position", "workspace_id", "item_id",
            "item_name", "JobType", "InvokeType", "StartTime", "EndTime", "RootActivityId", "FailureReason",
            "_failure_kind", "_failure_code", "_failure_message",
        ),
        ["RunId", "Status", "_end_raw"],
    )


def ingest_dataset_refreshes(pages: DataFrame, *, as_of, lookback_minutes: float | None = 1440,
                             workspaces: Sequence[str] = ()) -> DataFrame:
    """Dataset-refresh table from semantic-model job instances.

    Only default refresh jobs count: ``jobType`` is DefaultDatasetRefresh or
    absent (an explicit null is dropped). The lookback is on the end, else
    the start; a refresh with neither parsed is dropped.
    """
    j = _refresh_rows(pages, as_of=as_of, lookback_minutes=lookback_minutes, workspaces=workspaces)
    return j.select(
        F.coalesce("EndTime", "StartTime").alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("item_id").alias("DatasetId"),
        F.col("item_name").alias("DatasetName"),
        F.col("RunId").alias("RefreshId"),
        "Status", "StartTime", "EndTime",
        duration_ms("StartTime", "EndTime").alias("DurationMs"),
        "InvokeType", "JobType", "RootActivityId", "FailureReason",
    )


def ingest_dataset_refresh_errors(pages: DataFrame, *, as_of, lookback_minutes: float | None = 1440) -> DataFrame:
    """Refresh rows with an object failure reason split into code and message."""
    j = _refresh_rows(pages, as_of=as_of, lookback_minutes=lookback_minutes)
    kind = F.col("_failure_kind")
    return j.select(
        F.coalesce("EndTime", "StartTime").alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("item_id").alias("DatasetId"),
        F.col("item_name").alias("DatasetName"),
        F.col("RunId").alias("RefreshId"),
        F.col("InvokeType").alias("RefreshType"),
        "Status", "StartTime", "EndTime",
        duration_ms("StartTime", "EndTime").alias("DurationMs"),
        F.when(kind == "object", F.col("_failure_code")).alias("ErrorCode"),
        F.when(kind == "object", F.col("_failure_message"))
        .when(kind == "string", F.col("FailureReason"))
        .alias("ErrorMessage"),
    )


def _blank_run_rows(pages, item_type, id_col, name_col, *, as_of, lookback_hours) -> DataFrame:
    j = _runs_of_type(pages, item_type, as_of=as_of, hours=lookback_hours, workspaces=())
    j = _one_per_version(
        j.select("RunId", "Status", "_end_raw", "fetched_at", "page_id", "Position", "workspace_id", "item_id",
                 "item_name", "JobType", "StartTime", "EndTime", "FailureReason"),
        ["RunId", "Status", "_end_raw"],
    )
    return j.select(
        as_timestamp(as_of).alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("item_id").alias(id_col),
        F.col("item_name").alias(name_col),
        "RunId",
        F.coalesce("Status", F.lit("")).alias("Status"),
        F.col("StartTime").alias("StartTimeUtc"),
        F.col("EndTime").alias("EndTimeUtc"),
        duration_ms("StartTime", "EndTime").alias("DurationMs"),
        F.coalesce("JobType", F.lit("")).alias("JobType"),
        F.coalesce("FailureReason", F.lit("")).alias("FailureReason"),
    )


def ingest_spark_job_runs(pages: DataFrame, *, as_of, lookback_hours: float | None = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Spark job-definition run table with blank defaults; stamped with ``as_of``."""
    return _blank_run_rows(pages, "SparkJobDefinition", "JobDefinitionId", "JobDefinitionName",
                           as_of=as_of, lookback_hours=lookback_hours)


def ingest_notebook_runs(pages: DataFrame, *, as_of, lookback_hours: float | None = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Notebook run table with blank defaults; stamped with ``as_of``."""
    return _blank_run_rows(pages, "Notebook", "NotebookId", "NotebookName", as_of=as_of, lookback_hours=lookback_hours)


def ingest_activity_runs(pages: DataFrame) -> DataFrame:
    """Activity-run table: one row per activity record of each pipeline run.

    Field spellings vary (camelCase, ``activityRun*`` or PascalCase); each
    column takes the first spelling that is present and not null, ``""``,
    0 or false. I/O counters follow the same rule, with the last spelling
    kept even when it is 0. A page landed twice counts once.
    """
    r = listing_records(pages, "activity_runs", raw=("output",))

    def s(path):
        return nonblank(vget("v", path))

    def n(path):
        return nonzero(vget("v", path, "bigint"))

    start = parse_iso(F.coalesce(s("startTimeUtc"), s("activityRunStart"), s("ActivityRunStart")))
    end = parse_iso(F.coalesce(s("endTimeUtc"), s("activityRunEnd"), s("ActivityRunEnd")))
    out_is_obj = vkind("v", "output") == "object"
    err_is_obj = vkind("v", "error") == "object"

    def metric(*names):
        operands = [n("output." + x) for x in names[:-1]] + [vget("v", "output." + names[-1], "bigint")]
        return F.when(out_is_obj, F.coalesce(*operands))

    out_json = F.col("raw.output")
    rows = r.select(
        "workspace_id", "item_id", "parent_id", "page_no", "Position", "fetched_at", "page_id",
        F.coalesce(s("activityName"), s("ActivityName")).alias("ActivityName"),
        F.coalesce(s("activityType"), s("ActivityType")).alias("ActivityType"),
        F.coalesce(s("status"), s("Status")).alias("Status"),
        start.alias("StartTimeUtc"),
        end.alias("EndTimeUtc"),
        F.coalesce(n("durationInMs"), n("DurationInMs")).alias("_reported"),
        metric("dataRead", "rowsRead", "recordsRead", "bytesRead").alias("DataRead"),
        metric("dataWritten", "rowsWritten", "recordsWritten", "bytesWritten").alias("DataWritten"),
        metric("recordsProcessed", "rowsProcessed", "itemsProcessed").alias("RecordsProcessed"),
        F.when(out_is_obj & (out_json != "{}"), out_json).alias("ExecutionStatistics"),
        F.when(err_is_obj, vget("v", "error.code")).alias("ErrorCode"),
        F.when(err_is_obj, vget("v", "error.message")).alias("ErrorMessage"),
    )
    # A page landed twice repeats (run, page number, position): keep one copy.
    rows = latest_by(rows, ["parent_id", "page_no", "Position"], order=("fetched_at", "page_id"))
    return rows.select(
        F.coalesce("EndTimeUtc", "StartTimeUtc").alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("item_id").alias("PipelineId"),
        F.col("item_id").alias("PipelineName"),
        F.col("parent_id").alias("RunId"),
        "ActivityName", "ActivityType", "Status", "StartTimeUtc", "EndTimeUtc",
        F.coalesce("_reported", duration_ms("StartTimeUtc", "EndTimeUtc")).alias("DurationMs"),
        "DataRead", "DataWritten", "RecordsProcessed", "ExecutionStatistics", "ErrorCode", "ErrorMessage",
    )


def normalize_timestamps(pages: DataFrame) -> DataFrame:
    """Every distinct raw start/end string of job instances, parsed to UTC and formatted back."""
    r = listing_records(pages, "job_instances")
    raws = r.select(F.explode(F.array(vget("v", "startTimeUtc"), vget("v", "endTimeUtc"))).alias("Raw"))
    distinct = raws.filter(F.col("Raw").isNotNull()).distinct()
    parsed = parse_iso("Raw")
    return distinct.select("Raw", parsed.alias("Parsed"), to_iso(parsed).alias("Iso"))


def ingest_dataset_metadata(pages: DataFrame) -> DataFrame:
    """Semantic-model metadata from each workspace's latest ``datasets`` call.

    The latest call is chosen over every status; a workspace whose latest
    call failed has no rows rather than an older snapshot.
    """
    calls = pages.filter(F.col("endpoint") == "datasets").groupBy("workspace_id", "request_id").agg(
        F.max("fetched_at").alias("_f"), F.max("page_id").alias("_p"), F.min("http_status").alias("_lo"),
        F.max("http_status").alias("_hi"),
    )
    latest = calls.groupBy("workspace_id").agg(
        F.max_by(F.struct("request_id", "_lo", "_hi", "_f"), F.struct("_f", "_p")).alias("_c"))
    ok = latest.filter((F.col("_c._lo") == 200) & (F.col("_c._hi") == 200)).select(
        "workspace_id", F.col("_c.request_id").alias("request_id"), F.col("_c._f").alias("_call_time")
    )
    recs = listing_records(pages.join(ok, ["workspace_id", "request_id"], "left_semi"), "datasets")
    call_time = ok.drop("request_id")
    rows = recs.select(
        "workspace_id", "page_id", "Position", "fetched_at",
        vget("v", "id").alias("DatasetId"),
        F.coalesce(nonblank(vget("v", "displayName")), nonblank(vget("v", "name"))).alias("DatasetName"),
        vget("v", "description").alias("Description"),
        vget("v", "targetStorageMode").alias("Type"),
        parse_iso(vget("v", "createdDate")).alias("CreatedDate"),
        parse_iso(vget("v", "modifiedDate")).alias("ModifiedDate"),
        vget("v", "configuredBy").alias("CreatedBy"),
        vget("v", "modifiedBy").alias("ModifiedBy"),
        vget("v", "isRefreshable", "boolean").alias("IsRefreshable"),
    ).filter(F.col("DatasetId").isNotNull())
    rows = latest_by(rows, ["workspace_id", "DatasetId"], order=("fetched_at", "page_id", "Position"))
    rows = rows.join(call_time, on="workspace_id")
    return rows.select(
        F.col("_call_time").alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        "DatasetId", "DatasetName", "Description", "Type", "CreatedDate", "ModifiedDate", "CreatedBy",
        "ModifiedBy", "IsRefreshable",
    )


# ----------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the landed tables (views named
# after the tables); the tests compare each query with its statement.

def _records_sql(endpoint: str) -> str:
    return f"""
    SELECT p.workspace_id, p.item_id, p.page_id, p.request_id, {utc('p.fetched_at')} AS fetched_at,
           e.pos AS Position, e.rec
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = '{endpoint}' AND p.http_status = 200 AND json_valid(p.body)
      AND json_type(p.body, '$.value') = 'ARRAY'
    """


def _typed_runs_sql(item_type: str, id_col: str, name_col: str) -> str:
    start = iso_sql("json_extract_string(r.rec, '$.startTimeUtc')")
    end = iso_sql("json_extract_string(r.rec, '$.endTimeUtc')")
    return f"""
WITH items AS (
    SELECT i.workspace_id, json_extract_string(i.rec, '$.id') AS item_id,
           json_extract_string(i.rec, '$.displayName') AS item_name,
           json_extract_string(i.rec, '$.type') AS item_type
    FROM ({_records_sql('items')}) i
    WHERE json_extract_string(i.rec, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY i.workspace_id, json_extract_string(i.rec, '$.id')
                               ORDER BY i.fetched_at DESC, i.page_id DESC) = 1
),
runs AS (
    SELECT r.*, it.item_name,
           json_extract_string(r.rec, '$.id') AS RunId,
           json_extract_string(r.rec, '$.status') AS Status,
           json_extract_string(r.rec, '$.endTimeUtc') AS end_raw,
           {start} AS StartTime, {end} AS EndTime
    FROM ({_records_sql('job_instances')}) r
    JOIN items it ON it.workspace_id = r.workspace_id AND it.item_id = r.item_id AND it.item_type = '{item_type}'
),
kept AS (
    SELECT * FROM runs
    WHERE StartTime IS NOT NULL AND StartTime <= {AS_OF} AND StartTime >= {AS_OF} - INTERVAL 24 HOURS
    QUALIFY row_number() OVER (PARTITION BY RunId, Status, end_raw
                               ORDER BY fetched_at DESC, page_id DESC, Position DESC) = 1
),
typed AS (
    SELECT coalesce(EndTime, StartTime) AS TimeGenerated, workspace_id AS WorkspaceId,
           item_id AS {id_col}, item_name AS {name_col}, RunId,
           json_extract_string(rec, '$.itemId') AS ItemId, json_extract_string(rec, '$.jobType') AS JobType,
           json_extract_string(rec, '$.invokeType') AS InvokeType, Status, StartTime, EndTime,
           CAST(trunc((epoch_us(EndTime) - epoch_us(StartTime)) / 1000) AS BIGINT) AS DurationMs,
           json_extract_string(rec, '$.rootActivityId') AS RootActivityId,
           json_extract_string(rec, '$.failureReason') AS FailureReason
    FROM kept
)
"""


INGEST_DATAPIPE_RUNS_SQL = _typed_runs_sql("DataPipeline", "PipelineId", "PipelineName") + "SELECT * FROM typed"

INGEST_DATAFLOW_RUNS_SQL = _typed_runs_sql("Dataflow", "DataflowId", "DataflowName") + "SELECT * FROM typed"

RECENT_RUNS_SQL = _typed_runs_sql("DataPipeline", "PipelineId", "PipelineName") + f"""
SELECT TimeGenerated, PipelineId AS ItemKey, Status, RootActivityId, FailureReason, ItemId, RunId
FROM typed
WHERE TimeGenerated > {AS_OF} - INTERVAL 24 HOURS AND TimeGenerated <= {AS_OF}
ORDER BY TimeGenerated DESC, RunId ASC NULLS LAST, Status ASC NULLS LAST
LIMIT 20
"""

NORMALIZE_TIMESTAMPS_SQL = f"""
WITH r AS ({_records_sql('job_instances')}),
raw AS (
    SELECT json_extract_string(rec, '$.startTimeUtc') AS Raw FROM r
    UNION SELECT json_extract_string(rec, '$.endTimeUtc') FROM r
)
SELECT Raw, {iso_sql('Raw')} AS Parsed,
       strftime({iso_sql('Raw')}, '%Y-%m-%dT%H:%M:%S.%fZ') AS Iso
FROM raw WHERE Raw IS NOT NULL
"""


def _first_sql(paths, kind: str = "string", keep_last: bool = False) -> str:
    """First field that is present and not null, "", 0 or false (the last one as is when ``keep_last``)."""
    parts = []
    for i, p in enumerate(paths):
        last = keep_last and i == len(paths) - 1
        if kind == "string":
            v = f"json_extract_string(rec, '$.{p}')"
            parts.append(v if last else f"nullif({v}, '')")
        else:
            v = f"TRY_CAST(json_extract(rec, '$.{p}') AS BIGINT)"
            parts.append(v if last else f"nullif({v}, 0)")
    return "coalesce(" + ", ".join(parts) + ")"


def _metric_sql(names) -> str:
    body = _first_sql(["output." + n for n in names], "number", keep_last=True)
    return f"(CASE WHEN json_type(rec, '$.output') = 'OBJECT' THEN {body} END)"


INGEST_ACTIVITY_RUNS_SQL = f"""
WITH r AS (
    SELECT p.workspace_id, p.item_id, p.parent_id, p.page_no, p.page_id, {utc('p.fetched_at')} AS fetched_at,
           e.pos, e.rec
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'activity_runs' AND p.http_status = 200 AND json_valid(p.body)
      AND json_type(p.body, '$.value') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY p.parent_id, p.page_no, e.pos ORDER BY p.fetched_at DESC, p.page_id DESC) = 1
),
t AS (
    SELECT *,
           {iso_sql(_first_sql(['startTimeUtc', 'activityRunStart', 'ActivityRunStart']))} AS StartTimeUtc,
           {iso_sql(_first_sql(['endTimeUtc', 'activityRunEnd', 'ActivityRunEnd']))} AS EndTimeUtc
    FROM r
)
SELECT coalesce(EndTimeUtc, StartTimeUtc) AS TimeGenerated, workspace_id AS WorkspaceId, item_id AS PipelineId,
       item_id AS PipelineName, parent_id AS RunId,
       {_first_sql(['activityName', 'ActivityName'])} AS ActivityName,
       {_first_sql(['activityType', 'ActivityType'])} AS ActivityType,
       {_first_sql(['status', 'Status'])} AS Status,
       StartTimeUtc, EndTimeUtc,
       coalesce({_first_sql(['durationInMs', 'DurationInMs'], 'number')},
                CAST(trunc((epoch_us(EndTimeUtc) - epoch_us(StartTimeUtc)) / 1000) AS BIGINT)) AS DurationMs,
       {_metric_sql(['dataRead', 'rowsRead', 'recordsRead', 'bytesRead'])} AS DataRead,
       {_metric_sql(['dataWritten', 'rowsWritten', 'recordsWritten', 'bytesWritten'])} AS DataWritten,
       {_metric_sql(['recordsProcessed', 'rowsProcessed', 'itemsProcessed'])} AS RecordsProcessed,
       CASE WHEN json_type(rec, '$.output') = 'OBJECT' AND json_extract_string(rec, '$.output') <> '{{}}'
            THEN json_extract_string(rec, '$.output') END AS ExecutionStatistics,
       CASE WHEN json_type(rec, '$.error') = 'OBJECT' THEN json_extract_string(rec, '$.error.code') END AS ErrorCode,
       CASE WHEN json_type(rec, '$.error') = 'OBJECT' THEN json_extract_string(rec, '$.error.message') END AS ErrorMessage
FROM t
"""

_LATEST_STATUS_SQL = f"""
WITH r AS ({_records_sql('job_instances')}),
polls AS (SELECT json_extract_string(rec, '$.id') AS RunId, count(DISTINCT request_id) AS Polls FROM r GROUP BY 1),
newest AS (
    SELECT * FROM r WHERE json_extract_string(rec, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(rec, '$.id')
                               ORDER BY fetched_at DESC, page_id DESC, Position DESC) = 1
),
calls AS (
    SELECT workspace_id, request_id, max(fetched_at) AS f, max(page_id) AS p FROM api_pages
    WHERE endpoint = 'items' AND http_status = 200 GROUP BY ALL
),
latest_call AS (SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY f DESC, p DESC) = 1),
types AS (
    SELECT p.workspace_id, json_extract_string(e.rec, '$.id') AS item_id, json_extract_string(e.rec, '$.type') AS ItemType
    FROM api_pages p JOIN latest_call l ON l.workspace_id = p.workspace_id AND l.request_id = p.request_id,
         unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'items' AND p.http_status = 200
    QUALIFY row_number() OVER (PARTITION BY p.workspace_id, json_extract_string(e.rec, '$.id')
                               ORDER BY p.page_no DESC, e.pos DESC) = 1
),
st AS (
    SELECT n.workspace_id AS WorkspaceId, n.item_id AS ItemId, t.ItemType, json_extract_string(n.rec, '$.id') AS RunId,
           regexp_replace(json_extract_string(n.rec, '$.status'), '^\\s+|\\s+$', '', 'g') AS Status,
           {iso_sql("json_extract_string(n.rec, '$.startTimeUtc')")} AS StartTime,
           {iso_sql("json_extract_string(n.rec, '$.endTimeUtc')")} AS EndTime,
           n.fetched_at AS LastSeen, polls.Polls
    FROM newest n JOIN polls ON polls.RunId = json_extract_string(n.rec, '$.id')
    LEFT JOIN types t ON t.workspace_id = n.workspace_id AND t.item_id = n.item_id
)
"""

LATEST_RUN_STATUS_SQL = _LATEST_STATUS_SQL + "SELECT * FROM st"

SLOW_RUNS_SQL = _LATEST_STATUS_SQL + """,
done AS (
    SELECT *, CAST(trunc((epoch_us(EndTime) - epoch_us(StartTime)) / 1000) AS BIGINT) AS DurationMs FROM st
    WHERE lower(Status) = 'completed' AND EndTime >= StartTime AND ItemId IS NOT NULL
),
usual AS (SELECT WorkspaceId, ItemId, median(DurationMs) AS UsualMs, count(*) AS Runs FROM done GROUP BY ALL)
SELECT d.WorkspaceId, d.ItemId, d.ItemType, d.RunId, d.StartTime, d.DurationMs, u.UsualMs, u.Runs
FROM done d JOIN usual u ON u.WorkspaceId IS NOT DISTINCT FROM d.WorkspaceId AND u.ItemId = d.ItemId
WHERE d.DurationMs > 3 * u.UsualMs
"""

RUN_HEALTH_BY_WORKSPACE_SQL = _LATEST_STATUS_SQL + """
SELECT WorkspaceId, ItemType, CAST(StartTime AS DATE) AS Day, count(*) AS Runs,
       count(*) FILTER (WHERE lower(Status) = 'completed') AS Completed,
       count(*) FILTER (WHERE lower(Status) = 'failed') AS Failed,
       count(*) FILTER (WHERE lower(Status) IN ('inprogress', 'notstarted')) AS InProgress,
       CASE WHEN count(*) FILTER (WHERE lower(Status) IN ('completed', 'failed')) > 0
            THEN count(*) FILTER (WHERE lower(Status) = 'failed')
                 / count(*) FILTER (WHERE lower(Status) IN ('completed', 'failed')) END AS FailureRate
FROM st WHERE StartTime IS NOT NULL GROUP BY ALL
"""


def _refresh_sql(lookback_minutes: int) -> str:
    start = iso_sql("json_extract_string(r.rec, '$.startTimeUtc')")
    end = iso_sql("json_extract_string(r.rec, '$.endTimeUtc')")
    return f"""
WITH calls AS (
    SELECT workspace_id, request_id, max(fetched_at) AS f, max(page_id) AS p FROM api_pages
    WHERE endpoint = 'items' AND http_status = 200 GROUP BY ALL
),
latest_call AS (SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY f DESC, p DESC) = 1),
models AS (
    SELECT p.workspace_id, json_extract_string(e.rec, '$.id') AS item_id, json_extract_string(e.rec, '$.displayName') AS name
    FROM api_pages p JOIN latest_call l ON l.workspace_id = p.workspace_id AND l.request_id = p.request_id,
         unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'items' AND p.http_status = 200 AND json_extract_string(e.rec, '$.type') = 'SemanticModel'
    QUALIFY row_number() OVER (PARTITION BY p.workspace_id, json_extract_string(e.rec, '$.id')
                               ORDER BY p.page_no DESC, e.pos DESC) = 1
),
runs AS (
    SELECT r.*, m.name, {start} AS StartTime, {end} AS EndTime,
           json_extract_string(r.rec, '$.id') AS RefreshId, json_extract_string(r.rec, '$.status') AS Status,
           json_extract_string(r.rec, '$.endTimeUtc') AS end_raw
    FROM ({_records_sql('job_instances')}) r JOIN models m ON m.workspace_id = r.workspace_id AND m.item_id = r.item_id
    WHERE NOT json_exists(r.rec, '$.jobType') OR json_extract_string(r.rec, '$.jobType') = 'DefaultDatasetRefresh'
),
kept AS (
    SELECT * FROM runs
    WHERE coalesce(EndTime, StartTime) >= {AS_OF} - INTERVAL {lookback_minutes} MINUTES
      AND coalesce(EndTime, StartTime) <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY RefreshId, Status, end_raw ORDER BY fetched_at DESC, page_id DESC, Position DESC) = 1
)
"""


INGEST_DATASET_REFRESHES_SQL = _refresh_sql(1440) + """
SELECT coalesce(EndTime, StartTime) AS TimeGenerated, workspace_id AS WorkspaceId, item_id AS DatasetId, name AS DatasetName,
       RefreshId, Status, StartTime, EndTime,
       CAST(trunc((epoch_us(EndTime) - epoch_us(StartTime)) / 1000) AS BIGINT) AS DurationMs,
       json_extract_string(rec, '$.invokeType') AS InvokeType, json_extract_string(rec, '$.jobType') AS JobType,
       json_extract_string(rec, '$.rootActivityId') AS RootActivityId,
       json_extract_string(rec, '$.failureReason') AS FailureReason
FROM kept
"""

INGEST_DATASET_REFRESH_ERRORS_SQL = _refresh_sql(1440) + """
SELECT coalesce(EndTime, StartTime) AS TimeGenerated, workspace_id AS WorkspaceId, item_id AS DatasetId, name AS DatasetName,
       RefreshId, json_extract_string(rec, '$.invokeType') AS RefreshType, Status, StartTime, EndTime,
       CAST(trunc((epoch_us(EndTime) - epoch_us(StartTime)) / 1000) AS BIGINT) AS DurationMs,
       CASE WHEN json_type(rec, '$.failureReason') = 'OBJECT' THEN json_extract_string(rec, '$.failureReason.errorCode') END
           AS ErrorCode,
       CASE WHEN json_type(rec, '$.failureReason') = 'OBJECT' THEN json_extract_string(rec, '$.failureReason.message')
            WHEN json_type(rec, '$.failureReason') = 'VARCHAR' THEN json_extract_string(rec, '$.failureReason') END
           AS ErrorMessage
FROM kept
"""


def _blank_runs_sql(item_type: str, id_col: str, name_col: str) -> str:
    return _typed_runs_sql(item_type, id_col, name_col) + f"""
SELECT {AS_OF} AS TimeGenerated, WorkspaceId, {id_col}, {name_col}, RunId, coalesce(Status, '') AS Status,
       StartTime AS StartTimeUtc, EndTime AS EndTimeUtc, DurationMs, coalesce(JobType, '') AS JobType,
       coalesce(FailureReason, '') AS FailureReason
FROM typed
"""


INGEST_SPARK_JOB_RUNS_SQL = _blank_runs_sql("SparkJobDefinition", "JobDefinitionId", "JobDefinitionName")
INGEST_NOTEBOOK_RUNS_SQL = _blank_runs_sql("Notebook", "NotebookId", "NotebookName")

UNION_RECORDS_SQL = f"""
WITH pipe AS ({INGEST_DATAPIPE_RUNS_SQL}), flow AS ({INGEST_DATAFLOW_RUNS_SQL})
SELECT 'pipeline' AS Kind, TimeGenerated, WorkspaceId, PipelineId, PipelineName, CAST(NULL AS VARCHAR) AS DataflowId,
       CAST(NULL AS VARCHAR) AS DataflowName, RunId, ItemId, JobType, InvokeType, Status, StartTime, EndTime, DurationMs,
       RootActivityId, FailureReason FROM pipe
UNION ALL
SELECT 'dataflow', TimeGenerated, WorkspaceId, NULL, NULL, DataflowId, DataflowName, RunId, ItemId, JobType, InvokeType,
       Status, StartTime, EndTime, DurationMs, RootActivityId, FailureReason FROM flow
"""

INGEST_DATASET_METADATA_SQL = f"""
WITH calls AS (
    SELECT workspace_id, request_id, max(fetched_at) AS f, max(page_id) AS p, min(http_status) AS lo, max(http_status) AS hi
    FROM api_pages WHERE endpoint = 'datasets' GROUP BY ALL
),
latest AS (SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY f DESC, p DESC) = 1),
recs AS (
    SELECT p.workspace_id, {utc('p.fetched_at')} AS fetched_at, p.page_id, e.pos, e.rec, {utc('l.f')} AS call_time
    FROM api_pages p JOIN latest l ON l.workspace_id = p.workspace_id AND l.request_id = p.request_id,
         unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'datasets' AND l.lo = 200 AND l.hi = 200 AND json_extract_string(e.rec, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.workspace_id, json_extract_string(e.rec, '$.id')
                               ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
)
SELECT call_time AS TimeGenerated, workspace_id AS WorkspaceId, json_extract_string(rec, '$.id') AS DatasetId,
       coalesce(nullif(json_extract_string(rec, '$.displayName'), ''), nullif(json_extract_string(rec, '$.name'), '')) AS DatasetName,
       json_extract_string(rec, '$.description') AS Description, json_extract_string(rec, '$.targetStorageMode') AS Type,
       {iso_sql("json_extract_string(rec, '$.createdDate')")} AS CreatedDate,
       {iso_sql("json_extract_string(rec, '$.modifiedDate')")} AS ModifiedDate,
       json_extract_string(rec, '$.configuredBy') AS CreatedBy, json_extract_string(rec, '$.modifiedBy') AS ModifiedBy,
       TRY_CAST(json_extract(rec, '$.isRefreshable') AS BOOLEAN) AS IsRefreshable
FROM recs
"""


def failed_run_reasons(pages: DataFrame, *, as_of, lookback_hours: float = 7 * 24) -> DataFrame:
    """Why runs fail: runs whose current state is failed, per item type and error code.

    Counted on each run's newest polled version (so a run retried into
    success is not counted), with the start inside the lookback. The error
    code comes from an object failure reason; a plain-text reason has none.
    Each group reports its runs, workspaces, latest failure and that
    failure's message.
    """
    recs = job_instance_records(pages).filter(F.col("RunId").isNotNull())
    payload = F.struct("workspace_id", "item_id", "Status", "StartTime", "EndTime", "_failure_kind", "_failure_code",
                       "_failure_message", "FailureReason")
    newest = recs.groupBy("RunId").agg(F.max_by(payload, F.struct("fetched_at", "page_id", "Position")).alias("_v"))
    newest = newest.select("RunId", "_v.*")
    failed = newest.filter((F.lower(strip_ws("Status")) == "failed") & in_window(F.col("StartTime"), as_of,
                                                                                 minutes=lookback_hours * 60))
    listing = item_listing(pages).select("workspace_id", F.col("id").alias("item_id"), F.col("type").alias("ItemType"),
                                         "page_no", "Position")
    types = latest_by(listing, ["workspace_id", "item_id"], order=("page_no", "Position")).drop("page_no", "Position")
    failed = failed.join(types, ["workspace_id", "item_id"], "left")
    code = F.when(F.col("_failure_kind") == "object", F.col("_failure_code"))
    message = F.when(F.col("_failure_kind") == "object", F.col("_failure_message")).when(
        F.col("_failure_kind") == "string", F.col("FailureReason"))
    at = F.coalesce("EndTime", "StartTime")
    g = failed.withColumn("ErrorCode", code).groupBy("ItemType", "ErrorCode").agg(
        F.count(F.lit(1)).alias("Runs"),
        F.count_distinct("workspace_id").alias("Workspaces"),
        F.max(at).alias("LastFailure"),
        F.max_by(message, F.struct(at, F.col("RunId"))).alias("LatestMessage"),
    )
    return g.select("ItemType", "ErrorCode", "Runs", "Workspaces", "LastFailure", "LatestMessage")


FAILED_RUN_REASONS_SQL = _LATEST_STATUS_SQL.replace(
    "n.fetched_at AS LastSeen, polls.Polls",
    "n.fetched_at AS LastSeen, polls.Polls, n.rec AS rec",
) + f""",
failed AS (
    SELECT *, coalesce(EndTime, StartTime) AS failed_at,
           CASE WHEN json_type(rec, '$.failureReason') = 'OBJECT' THEN json_extract_string(rec, '$.failureReason.errorCode') END AS ErrorCode,
           CASE WHEN json_type(rec, '$.failureReason') = 'OBJECT' THEN json_extract_string(rec, '$.failureReason.message')
                WHEN json_type(rec, '$.failureReason') = 'VARCHAR' THEN json_extract_string(rec, '$.failureReason') END AS msg
    FROM st WHERE lower(Status) = 'failed' AND StartTime IS NOT NULL AND StartTime <= {AS_OF}
      AND StartTime >= {AS_OF} - INTERVAL 168 HOURS
)
SELECT ItemType, ErrorCode, count(*) AS Runs, count(DISTINCT WorkspaceId) AS Workspaces, max(failed_at) AS LastFailure,
       arg_max(msg, row(failed_at, RunId)) AS LatestMessage
FROM failed GROUP BY ItemType, ErrorCode
"""
