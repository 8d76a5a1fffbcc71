"""What depends on what: reports that follow item lineage over any number of edges.

Lineage is a directed graph per workspace that may hold cycles. Both searches
here advance by one edge a round and store what is new; they stop when a round
finds nothing. ``reachable`` lists every pair of a start and an item that it
leads to. ``newest_upstream`` hands a maximum down the graph instead, so its
table stays at two rows per item however many items lie upstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.operators.inventory import LINEAGE_EDGES_SQL, lineage_edges, listed_items
from opslens.operators.runs import LATEST_RUN_STATUS_SQL, latest_run_status
from opslens.session import cut_lineage

MERGED_ROUNDS = 16  # rounds stored apart before they are written as one table


def reachable(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Every item that a start leads to over one or more edges, with the fewest edges needed.

    ``starts`` has ``WorkspaceId`` and ``StartId``, ``edges`` has ``WorkspaceId``,
    ``SourceId`` and ``TargetId``. Gives ``WorkspaceId``, ``StartId``, ``ItemId`` and
    ``Hops``; a start never reaches itself.
    """
    edges = cut_lineage(edges.select("WorkspaceId", F.col("SourceId").alias("ItemId"), "TargetId").dropna().distinct())
    newest = cut_lineage(starts.select("WorkspaceId", "StartId", F.col("StartId").alias("ItemId"), F.lit(0).alias("Hops")).dropna().distinct())
    found, hops = [newest], 0
    while not newest.isEmpty():
        hops += 1
        known = reduce(DataFrame.unionAll, found)
        step = newest.join(edges, ["WorkspaceId", "ItemId"]).select("WorkspaceId", "StartId", F.col("TargetId").alias("ItemId")).distinct()
        newest = cut_lineage(step.join(known, ["WorkspaceId", "StartId", "ItemId"], "left_anti").withColumn("Hops", F.lit(hops)))
        found = [cut_lineage(known), newest] if len(found) == MERGED_ROUNDS else [*found, newest]
    return reduce(DataFrame.unionAll, found).filter("Hops > 0")


def newest_upstream(items: DataFrame, edges: DataFrame) -> DataFrame:
    """For every item the greatest time among the items upstream of it, and whose it is.

    ``items`` has ``WorkspaceId``, ``ItemId`` and ``At``, one row per item. Gives
    ``WorkspaceId``, ``ItemId``, ``UpstreamAt`` and ``UpstreamItemId``, ties to the smallest
    id; items without any upstream time have no row, and an item is never its own.

    Every item keeps its best two sources: one may be the item itself, where
    a cycle leads back to it.
    """
    edges = cut_lineage(edges.select("WorkspaceId", F.col("SourceId").alias("ItemId"), "TargetId").dropna().distinct())
    best = Window.partitionBy("WorkspaceId", "ItemId").orderBy(F.desc("At"), "From")
    news = cut_lineage(items.dropna().select("WorkspaceId", "ItemId", F.col("ItemId").alias("From"), "At"))
    kept = news.limit(0)
    while not news.isEmpty():
        sent = news.join(edges, ["WorkspaceId", "ItemId"]).select("WorkspaceId", F.col("TargetId").alias("ItemId"), "From", "At")
        merged = kept.withColumn("New", F.lit(False)).unionByName(sent.withColumn("New", F.lit(True))).groupBy(
            "WorkspaceId", "ItemId", "From", "At").agg(F.min("New").alias("New"))
        merged = cut_lineage(merged.withColumn("_rank", F.row_number().over(best)).filter("_rank <= 2").drop("_rank"))
        kept, news = merged.drop("New"), merged.filter("New").drop("New")
    own = F.struct("At", "From")
    first = F.struct(F.negate(F.unix_micros("At")), "From")
    return kept.filter("From <> ItemId").groupBy("WorkspaceId", "ItemId").agg(F.min_by(own, first).alias("_b")).select(
        "WorkspaceId", "ItemId", F.col("_b.At").alias("UpstreamAt"), F.col("_b.From").alias("UpstreamItemId"))


def failure_impact(pages: DataFrame) -> DataFrame:
    """For every item whose latest finished run failed, all items that depend on it, near or far.

    A run counts by its latest state, and an item by its run started last. ``Hops``
    is the smallest number of dependencies between the two items.
    """
    finished = latest_run_status(pages).filter(F.col("StartTime").isNotNull() & F.lower("Status").isin("completed", "failed"))
    latest = finished.groupBy("WorkspaceId", "ItemId").agg(
        F.max_by(F.struct("RunId", "StartTime", F.lower("Status").alias("Status")), F.struct("StartTime", "RunId")).alias("_r"))
    failed = cut_lineage(latest.filter(F.col("_r.Status") == "failed").select(
        "WorkspaceId", F.col("ItemId").alias("StartId"), F.col("_r.RunId").alias("RunId"), F.col("_r.StartTime").alias("RunStart")))
    edges = cut_lineage(lineage_edges(pages).select("WorkspaceId", "SourceId", "TargetId", "TargetType"))
    types = edges.select("WorkspaceId", F.col("TargetId").alias("ItemId"), "TargetType").distinct()
    return reachable(failed, edges).join(failed, ["WorkspaceId", "StartId"]).join(types, ["WorkspaceId", "ItemId"]).select(
        "WorkspaceId", F.col("StartId").alias("FailedItemId"), "RunId", "RunStart", F.col("ItemId").alias("ImpactedItemId"),
        F.col("TargetType").alias("ImpactedItemType"), "Hops")


def stale_models(pages: DataFrame) -> DataFrame:
    """Semantic models and whether any item they are built from has newer data than their last refresh.

    An item's data is as new as its last completed run. Models without runs or
    lineage have a row too.
    """
    completed = latest_run_status(pages).filter(F.col("EndTime").isNotNull() & (F.lower("Status") == "completed"))
    updated = cut_lineage(completed.groupBy("WorkspaceId", "ItemId").agg(F.max("EndTime").alias("At")))
    models = listed_items(pages).filter(F.col("type") == "SemanticModel").select(
        F.col("workspace_id").alias("WorkspaceId"), F.col("id").alias("ItemId"))
    upstream = newest_upstream(updated, lineage_edges(pages))
    out = models.join(updated, ["WorkspaceId", "ItemId"], "left").join(upstream, ["WorkspaceId", "ItemId"], "left")
    stale = F.col("UpstreamAt").isNotNull() & (F.col("At").isNull() | (F.col("UpstreamAt") > F.col("At")))
    return out.select("WorkspaceId", F.col("ItemId").alias("DatasetId"), F.col("At").alias("LastRefresh"), "UpstreamItemId",
                      "UpstreamAt", stale.alias("Stale"))


# ----------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the landed tables.

_GRAPH_SQL = f"""
WITH RECURSIVE status AS ({LATEST_RUN_STATUS_SQL}),
edges AS ({LINEAGE_EDGES_SQL}),
"""

FAILURE_IMPACT_SQL = _GRAPH_SQL + """
failed AS (
    SELECT * FROM (
        SELECT * FROM status WHERE StartTime IS NOT NULL AND lower(Status) IN ('completed', 'failed')
        QUALIFY row_number() OVER (PARTITION BY WorkspaceId, ItemId ORDER BY StartTime DESC, RunId DESC) = 1
    ) WHERE lower(Status) = 'failed'
),
walk(WorkspaceId, StartId, ItemId, Hops) AS (
    SELECT WorkspaceId, ItemId, ItemId, 0 FROM failed
    UNION
    SELECT w.WorkspaceId, w.StartId, e.TargetId, w.Hops + 1
    FROM walk w JOIN edges e ON e.WorkspaceId = w.WorkspaceId AND e.SourceId = w.ItemId
    WHERE e.TargetId IS NOT NULL AND w.Hops < 40
)
SELECT f.WorkspaceId, f.ItemId AS FailedItemId, f.RunId, f.StartTime AS RunStart, w.ItemId AS ImpactedItemId,
       (SELECT any_value(e.TargetType) FROM edges e WHERE e.WorkspaceId = w.WorkspaceId AND e.TargetId = w.ItemId) AS ImpactedItemType,
       min(w.Hops) AS Hops
FROM walk w JOIN failed f ON f.WorkspaceId = w.WorkspaceId AND f.ItemId = w.StartId
WHERE w.ItemId <> w.StartId GROUP BY ALL
"""

STALE_MODELS_SQL = _GRAPH_SQL + """
updated AS (
    SELECT WorkspaceId, ItemId, max(EndTime) AS At FROM status
    WHERE EndTime IS NOT NULL AND lower(Status) = 'completed' GROUP BY ALL
),
models AS (
    SELECT DISTINCT p.workspace_id AS WorkspaceId, json_extract_string(e.rec, '$.id') AS ItemId
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) AS e(rec)
    WHERE p.endpoint = 'items' AND p.http_status = 200 AND json_extract_string(e.rec, '$.type') = 'SemanticModel'
      AND p.request_id = (SELECT q.request_id FROM api_pages q WHERE q.endpoint = 'items' AND q.http_status = 200
                          AND q.workspace_id = p.workspace_id ORDER BY q.fetched_at DESC, q.page_id DESC LIMIT 1)
),
walk(WorkspaceId, ModelId, ItemId) AS (
    SELECT WorkspaceId, ItemId, ItemId FROM models
    UNION
    SELECT w.WorkspaceId, w.ModelId, e.SourceId FROM walk w
    JOIN edges e ON e.WorkspaceId = w.WorkspaceId AND e.TargetId = w.ItemId WHERE e.SourceId IS NOT NULL
),
newest AS (
    SELECT w.WorkspaceId, w.ModelId, u.ItemId, u.At FROM walk w
    JOIN updated u ON u.WorkspaceId = w.WorkspaceId AND u.ItemId = w.ItemId WHERE w.ItemId <> w.ModelId
    QUALIFY row_number() OVER (PARTITION BY w.WorkspaceId, w.ModelId ORDER BY u.At DESC, u.ItemId) = 1
)
SELECT m.WorkspaceId, m.ItemId AS DatasetId, u.At AS LastRefresh, n.ItemId AS UpstreamItemId, n.At AS UpstreamAt,
       n.At IS NOT NULL AND (u.At IS NULL OR n.At > u.At) AS Stale
FROM models m LEFT JOIN updated u ON u.WorkspaceId = m.WorkspaceId AND u.ItemId = m.ItemId
LEFT JOIN newest n ON n.WorkspaceId = m.WorkspaceId AND n.ModelId = m.ItemId
"""
