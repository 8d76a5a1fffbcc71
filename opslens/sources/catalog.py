"""Directory views over landed listings: items, workspaces, capacities.

Listings are polled repeatedly, so every view picks a version. Two rules
occur:

* latest record per key across all polls (``latest_by``), and
* all records of the latest call per scope (``latest_call``), where a call
  is every page sharing one ``request_id``.

Both are aggregations with ``max_by`` over ``(fetched_at, page_id)``, so ties
resolve to the larger page id. Each task first reduces its own rows to one per
key, so a busy workspace never meets whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.functions.values import vget
from opslens.sources.pages import listing_records, pages_of

ORDER = ("fetched_at", "page_id")


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in rest])


def latest_call(pages: DataFrame, endpoint: str, *, scope: Sequence[str] = ("workspace_id",), as_of=None,
                or_failure: bool = False) -> DataFrame:
    """Pages of the latest 200 call of an endpoint per scope, fetched by ``as_of``.

    A call's time is the latest ``fetched_at`` of its pages; ties go to the
    call holding the larger page id. With ``or_failure`` the latest call counts
    whatever its status, and a scope where a page of it failed has no pages.
    """
    scope = list(scope)
    p = pages_of(pages, endpoint, as_of=as_of, ok_only=not or_failure)
    calls = p.groupBy(*scope, "request_id").agg(
        F.max("fetched_at").alias("_f"), F.max("page_id").alias("_p"), F.bool_and(F.col("http_status") == 200).alias("_ok")
    )
    best = calls.groupBy(*scope).agg(F.max_by(F.struct("request_id", "_ok"), F.struct("_f", "_p")).alias("_c"))
    best = best.filter("_c._ok").select(*scope, F.col("_c.request_id").alias("request_id"))
    return p.join(best, on=[*scope, "request_id"], how="left_semi")


def _item_columns(recs: DataFrame) -> DataFrame:
    return recs.select(
        "workspace_id",
        "page_id",
        "page_no",
        "Position",
        "fetched_at",
        "request_id",
        vget("v", "id").alias("id"),
        vget("v", "displayName").alias("displayName"),
        vget("v", "type").alias("type"),
        vget("v", "description").alias("description"),
    )


def item_listing(pages: DataFrame, *, as_of=None, or_failure: bool = False) -> DataFrame:
    """Records of each workspace's latest 200 ``items`` call at or before ``as_of`` (see ``latest_call``)."""
    latest = latest_call(pages, "items", as_of=as_of, or_failure=or_failure)
    return _item_columns(listing_records(latest, "items"))


def item_catalog(pages: DataFrame, *, as_of=None) -> DataFrame:
    """Every item ever listed per workspace, described by its latest listing.

    Columns: workspace_id, item_id, item_name, item_type, item_description.
    """
    recs = _item_columns(listing_records(pages, "items", as_of=as_of))
    recs = recs.filter(F.col("id").isNotNull()).select(
        "workspace_id",
        F.col("id").alias("item_id"),
        F.col("displayName").alias("item_name"),
        F.col("type").alias("item_type"),
        F.col("description").alias("item_description"),
        "fetched_at",
        "page_id",
    )
    return latest_by(recs, ["workspace_id", "item_id"]).drop("fetched_at", "page_id")


def workspace_directory(pages: DataFrame, *, as_of=None, latest_call_only: bool = False) -> DataFrame:
    """Workspaces visible to the tenant listing, one row per id.

    Columns: WorkspaceId, WorkspaceName, WorkspaceType, CapacityId, fetched_at.
    By default each id takes its element from the latest page listing it;
    with ``latest_call_only`` only the latest ``workspaces`` call counts.
    """
    if latest_call_only:
        recs = listing_records(latest_call(pages, "workspaces", scope=[], as_of=as_of), "workspaces")
    else:
        recs = listing_records(pages, "workspaces", as_of=as_of)
    ws = recs.select(
        vget("v", "id").alias("WorkspaceId"),
        vget("v", "displayName").alias("WorkspaceName"),
        vget("v", "type").alias("WorkspaceType"),
        vget("v", "capacityId").alias("CapacityId"),
        "fetched_at",
        "page_id",
        "page_no",
        "Position",
    ).filter(F.col("WorkspaceId").isNotNull())
    return latest_by(ws, ["WorkspaceId"]).drop("page_id")


def capacity_directory(pages: DataFrame, *, as_of=None) -> DataFrame:
    """Capacities from ``capacities`` listings, latest element per id.

    Columns: CapacityId, CapacityName, CapacitySku, Region, State, fetched_at.
    """
    recs = listing_records(pages, "capacities", as_of=as_of)
    caps = recs.select(
        vget("v", "id").alias("CapacityId"),
        vget("v", "displayName").alias("CapacityName"),
        vget("v", "sku").alias("CapacitySku"),
        vget("v", "region").alias("Region"),
        vget("v", "state").alias("State"),
        "fetched_at",
        "page_id",
    ).filter(F.col("CapacityId").isNotNull())
    return latest_by(caps, ["CapacityId"]).drop("page_id")
