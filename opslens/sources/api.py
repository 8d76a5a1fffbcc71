"""Collecting from the platform APIs: plan requests, fetch pages on executors,
and account for each planned request.

A request is one row ``(endpoint, workspace_id, item_id, parent_id,
window_start, window_end)``. Requests are planned as DataFrames from what is
already known (scopes, listed items, finished runs, audit day windows), so
planning itself scales with the fleet. Fetching is a ``mapInPandas`` over
the request rows: each task follows continuation tokens for its requests
through a caller-supplied ``transport`` and yields one bronze page row per
response page. ``repartition(max_parallel)`` caps concurrent callers to
respect the API's rate limits.

A 403 or 404 answer skips that request (its page is landed with the
status), never the job. 429 and 5xx answers are retried a bounded number of
times; the last answer is landed either way.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.functions.timefmt import utc_date
from opslens.functions.values import array_len
from opslens.operators.runs import job_instance_records
from opslens.sources.catalog import item_catalog
from opslens.sources.pages import PAGE_KEYS
from opslens.sources.scopes import audit_request_windows, resolve_scopes

REQUEST_SCHEMA = (
    "endpoint string, workspace_id string, item_id string, parent_id string, "
    "window_start timestamp, window_end timestamp"
)
PAGE_SCHEMA = (
    "request_id string, endpoint string, workspace_id string, item_id string, parent_id string, page_no int, "
    "fetched_at timestamp, http_status int, body string"
)

RUNNABLE_TYPES = ("DataPipeline", "Dataflow", "Notebook", "SparkJobDefinition", "SemanticModel")
LISTED_ENDPOINTS = ("items", "job_instances", "capacity_workloads", "activity_events")
RETRIED = (429, 500, 502, 503, 504)
SKIPPED = (403, 404)

# transport(request: dict, continuation_token: str | None) -> (http_status, body_text)
Transport = Callable[[dict, "str | None"], "tuple[int, str | None]"]


def _requests(df: DataFrame) -> DataFrame:
    cols = {
        "endpoint": "string", "workspace_id": "string", "item_id": "string", "parent_id": "string",
        "window_start": "timestamp", "window_end": "timestamp",
    }
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()])


def plan_listing_requests(pages: DataFrame, *, as_of, lookback_hours: float = 24, workspaces=()) -> DataFrame:
    """Listing requests for a cycle: items per workspace, job instances per runnable item,
    workloads per capacity and audit events per workspace and UTC day."""
    scopes = resolve_scopes(pages, workspaces=workspaces)
    items = _requests(scopes.select(F.lit("items").alias("endpoint"), F.col("WorkspaceId").alias("workspace_id")))
    runnable = item_catalog(pages).filter(F.col("item_type").isin(*RUNNABLE_TYPES)).join(
        scopes.select(F.col("WorkspaceId").alias("workspace_id")), "workspace_id", "left_semi"
    )
    jobs = _requests(runnable.select(F.lit("job_instances").alias("endpoint"), "workspace_id", "item_id"))
    caps = _requests(
        scopes.filter(F.col("CapacityId").isNotNull()).select(
            F.lit("capacity_workloads").alias("endpoint"), F.col("CapacityId").alias("parent_id")
        ).distinct()
    )
    windows = audit_request_windows(pages, as_of=as_of, lookback_hours=lookback_hours).join(
        scopes.select("WorkspaceId"), "WorkspaceId", "left_semi"
    )
    audit = _requests(windows.select(
        F.lit("activity_events").alias("endpoint"), F.col("WorkspaceId").alias("workspace_id"),
        F.col("WindowStart").alias("window_start"), F.col("WindowEnd").alias("window_end"),
    ))
    return items.unionByName(jobs).unionByName(caps).unionByName(audit)


def plan_child_requests(pages: DataFrame) -> DataFrame:
    """One activity-run request per finished pipeline run (a run with an end time)."""
    catalog = item_catalog(pages).filter(F.col("item_type") == "DataPipeline").select("workspace_id", "item_id")
    runs = job_instance_records(pages).filter(F.col("EndTime").isNotNull() & F.col("RunId").isNotNull())
    runs = runs.join(catalog, ["workspace_id", "item_id"], "left_semi")
    return _requests(
        runs.select(F.lit("activity_runs").alias("endpoint"), "workspace_id", "item_id",
                    F.col("RunId").alias("parent_id")).distinct()
    )


def _next_token(body: str | None) -> str | None:
    if not body:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc.get("continuationToken") if isinstance(doc, dict) else None


def _fetcher(transport: Transport, max_attempts: int, backoff_seconds: float, max_pages: int | None):
    def run(batches):
        for pdf in batches:
            out = []
            for req in pdf.to_dict("records"):
                req = {k: (None if pd.isna(v) else v) for k, v in req.items()}
                request_id = "|".join(str(req[k] or "") for k in ("endpoint", "workspace_id", "item_id", "parent_id",
                                                                   "window_start"))
                token, page_no = None, 0
                while max_pages is None or page_no < max_pages:
                    status, body = 0, None
                    for attempt in range(1, max_attempts + 1):
                        try:
                            status, body = transport(req, token)
                        except Exception as exc:  # a transport error counts as a retryable failure
                            status, body = 599, json.dumps({"errorCode": type(exc).__name__, "message": str(exc)})
                        if status not in RETRIED:
                            break
                        if attempt < max_attempts and backoff_seconds:
                            time.sleep(min(backoff_seconds * attempt, 300.0))
                    out.append((request_id, req["endpoint"], req["workspace_id"], req["item_id"], req["parent_id"],
                                page_no, pd.Timestamp.now(tz="UTC"), int(status), body))
                    token = _next_token(body) if status == 200 else None
                    if token is None:
                        break
                    page_no += 1
            yield pd.DataFrame(out, columns=["request_id", "endpoint", "workspace_id", "item_id", "parent_id",
                                             "page_no", "fetched_at", "http_status", "body"])

    return run


def fetch_pages(requests: DataFrame, transport: Transport, *, max_attempts: int = 3, backoff_seconds: float = 1.0,
                max_parallel: int | None = None, max_pages: int | None = None) -> DataFrame:
    """Call the API for every request row and return one bronze row per response page.

    ``transport`` runs on executors, so it must be importable there or be a
    closure. Continuation tokens are followed to their end unless the caller sets
    ``max_pages``. Page ids are assigned by the landing table, not here.
    """
    r = requests.repartition(max_parallel) if max_parallel else requests
    return r.mapInPandas(_fetcher(transport, max_attempts, backoff_seconds, max_pages), PAGE_SCHEMA)


REQUEST_KEYS = ["endpoint", "workspace_id", "item_id", "parent_id"]


def response_pages(requests: DataFrame, pages: DataFrame, endpoints) -> DataFrame:
    """The landed pages that answer planned requests of ``endpoints``, one row per response page as landed.

    An audit page answers the request for the UTC day of its events; one
    without events names no day and counts for any request of its workspace.
    """
    p = pages.filter(F.col("endpoint").isin(*endpoints))
    first_event = F.get_json_object("body", "$.activityEventEntities[0].CreationTime")
    day = F.when(F.col("endpoint") == "activity_events", F.substring(first_event, 1, 10).try_cast("date"))
    r = requests.select(*[F.col(k).alias(f"_{k}") for k in REQUEST_KEYS], utc_date("window_start").alias("_asked_day"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in REQUEST_KEYS]
    same.append(F.col("_day").isNull() | F.col("_asked_day").isNull() | (F.col("_day") == F.col("_asked_day")))
    return p.withColumn("_day", day).join(r, same, "left_semi").drop("_day")


def request_outcomes(requests: DataFrame, pages: DataFrame, endpoints) -> DataFrame:
    """What the landed pages say about each planned request of ``endpoints``.

    One row per request: calls and pages landed, the status of its latest
    page, records returned, and whether the request was skipped (403/404)
    or never answered.
    """
    keys = REQUEST_KEYS
    p = pages.filter(F.col("endpoint").isin(*endpoints)).select(*PAGE_KEYS, "body")
    arr = F.try_variant_get(F.try_parse_json("body"), "$.value", "array<variant>")
    per = p.groupBy(*keys).agg(
        F.count_distinct("request_id").alias("Calls"),
        F.count(F.lit(1)).alias("Pages"),
        F.max_by("http_status", F.struct("fetched_at", "page_id")).alias("LastStatus"),
        F.max("fetched_at").alias("LastFetched"),
        F.sum(F.when(F.col("http_status") == 200, F.coalesce(array_len(arr), F.lit(0))).otherwise(0)).alias("Records"),
    )
    cond = [requests[k].eqNullSafe(per[k]) for k in keys]
    out = requests.join(per, cond, "left").select(
        *[requests[k] for k in keys], "window_start", "window_end",
        F.coalesce("Calls", F.lit(0)).cast("long").alias("Calls"),
        F.coalesce("Pages", F.lit(0)).cast("long").alias("Pages"),
        "LastStatus", "LastFetched",
        F.coalesce("Records", F.lit(0)).cast("long").alias("Records"),
    )
    outcome = (
        F.when(F.col("LastStatus").isNull(), F.lit("not_landed"))
        .when(F.col("LastStatus").isin(*SKIPPED), F.lit("skipped"))
        .when(F.col("LastStatus") == 200, F.lit("ok"))
        .otherwise(F.lit("failed"))
    )
    return out.withColumn("Outcome", outcome)


def scan_api(pages: DataFrame, *, as_of, lookback_hours: float = 24) -> DataFrame:
    """The response pages of a cycle's listing requests, one row per page as landed."""
    requests = plan_listing_requests(pages, as_of=as_of, lookback_hours=lookback_hours)
    return response_pages(requests, pages, LISTED_ENDPOINTS)


def fetch_children(pages: DataFrame) -> DataFrame:
    """One activity-run request per finished pipeline run, with its landed outcome (403/404 skip that run only)."""
    return request_outcomes(plan_child_requests(pages), pages, ["activity_runs"])
