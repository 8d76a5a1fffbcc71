"""Inventory tables: items, workspaces and capacities, lakehouses, Git state,
lineage, semantic models, real-time and ML items, and mirrored databases.

Most tables start from each workspace's latest items listing and join one
detail page per item (its latest). Listings and details are small per
workspace but many across a fleet; every join here is an equi-join on
(workspace, item), left outer where the detail is optional, so a failed
detail call never drops the item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.functions.reference_sql import AS_OF, iso_sql, utc
from opslens.functions.timefmt import as_timestamp, parse_iso
from opslens.functions.values import array_len, nonblank, vget, vsize
from opslens.operators.runs import in_window, job_instance_records
from opslens.sources.catalog import capacity_directory, item_listing, latest_by, workspace_directory
from opslens.sources.pages import PAGE_KEYS, pages_of

REALTIME_TYPES = ("Eventhouse", "KQLDatabase", "Eventstream")
ML_TYPES = ("MLModel", "MLExperiment")


def listed_items(pages: DataFrame, *, as_of=None) -> DataFrame:
    """One row per item of each workspace's latest 200 items listing (first occurrence kept)."""
    items = item_listing(pages, as_of=as_of).filter(F.col("id").isNotNull())
    items = items.withColumn("_neg_page", -F.col("page_no")).withColumn("_neg_pos", -F.col("Position"))
    first = latest_by(items.drop("fetched_at", "request_id", "page_id"), ["workspace_id", "id"],
                      order=("_neg_page", "_neg_pos"))
    return first.drop("_neg_page", "_neg_pos")


def latest_page_per(pages: DataFrame, endpoint: str, keys: list[str], *, as_of=None, ok_only: bool = False) -> DataFrame:
    """The latest page of an endpoint per key (any status unless ``ok_only``), body parsed."""
    p = pages_of(pages, endpoint, as_of=as_of, ok_only=ok_only).select(*PAGE_KEYS, "body")
    latest = latest_by(p, keys)
    return latest.withColumn("v", F.try_parse_json("body"))


def lakehouse_inventory(pages: DataFrame, *, as_of) -> DataFrame:
    """Lakehouses per workspace, with the description from their latest detail record."""
    lh = listed_items(pages, as_of=as_of).filter(F.col("type") == "Lakehouse")
    detail = latest_page_per(pages, "lakehouse_detail", ["workspace_id", "item_id"], ok_only=True).select(
        "workspace_id", F.col("item_id").alias("id"), vget("v", "description").alias("_desc")
    )
    out = lh.join(detail, on=["workspace_id", "id"], how="left")
    return out.select(
        as_timestamp(as_of).alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("id").alias("LakehouseId"),
        F.col("displayName").alias("LakehouseName"),
        F.coalesce("_desc", F.lit("")).alias("Description"),
    )


def _latest_git(pages: DataFrame, as_of) -> DataFrame:
    g = latest_page_per(pages, "git_status", ["workspace_id"], as_of=as_of)
    return g.filter(F.col("http_status") == 200)


def git_status(pages: DataFrame, *, as_of) -> DataFrame:
    """Git sync state per workspace from its latest status page (only when that is 200)."""
    g = _latest_git(pages, as_of)
    changes = F.try_variant_get(F.col("v"), "$.changes", "array<variant>")
    conflict = F.filter(
        changes,
        lambda c: F.coalesce(~F.try_variant_get(c, "$.conflictType", "string").isin("", "None"), F.lit(False)),
    )
    return g.select(
        F.col("fetched_at").alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        vget("v", "workspaceHead").alias("WorkspaceHead"),
        vget("v", "remoteCommitHash").alias("RemoteCommitHash"),
        F.coalesce(array_len(changes), F.lit(0)).cast("int").alias("ChangeCount"),
        F.coalesce(array_len(conflict), F.lit(0)).cast("int").alias("ConflictCount"),
        vget("v", "gitProviderDetails.gitProviderType").alias("GitProviderType"),
        vget("v", "gitProviderDetails.repositoryName").alias("RepositoryName"),
        vget("v", "gitProviderDetails.branchName").alias("BranchName"),
    )


def git_changes(pages: DataFrame, *, as_of) -> DataFrame:
    """One row per pending Git change of each workspace, in order."""
    g = _latest_git(pages, as_of)
    changes = F.try_variant_get(F.col("v"), "$.changes", "array<variant>")
    e = g.select("workspace_id", "fetched_at", "v", F.posexplode(changes).alias("_pos", "c"))
    return e.select(
        F.col("fetched_at").alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        (F.col("_pos") + 1).cast("int").alias("Position"),
        vget("c", "itemMetadata.itemIdentifier.objectId").alias("ItemId"),
        vget("c", "itemMetadata.displayName").alias("ItemName"),
        vget("c", "itemMetadata.itemType").alias("ItemType"),
        vget("c", "workspaceChange").alias("WorkspaceChange"),
        vget("c", "remoteChange").alias("RemoteChange"),
        vget("c", "conflictType").alias("ConflictType"),
        vget("v", "gitProviderDetails.branchName").alias("BranchName"),
        vget("v", "remoteCommitHash").alias("LastCommitSha"),
    )


def lineage_degrees(pages: DataFrame, *, as_of) -> DataFrame:
    """Upstream and downstream dependency counts for every listed item; 0 when unavailable."""
    items = listed_items(pages, as_of=as_of)
    lin = latest_page_per(pages, "lineage", ["workspace_id", "item_id"], as_of=as_of)
    ok = F.col("http_status") == 200
    lin = lin.select(
        "workspace_id", F.col("item_id").alias("id"),
        F.when(ok, vsize("v", "upstreamItems")).alias("_up"),
        F.when(ok, vsize("v", "downstreamItems")).alias("_down"),
    )
    out = items.join(lin, on=["workspace_id", "id"], how="left")
    return out.select(
        as_timestamp(as_of).alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("id").alias("ItemId"),
        F.col("displayName").alias("ItemName"),
        F.col("type").alias("ItemType"),
        F.coalesce("_up", F.lit(0)).cast("int").alias("UpstreamCount"),
        F.coalesce("_down", F.lit(0)).cast("int").alias("DownstreamCount"),
    )


def lineage_edges(pages: DataFrame) -> DataFrame:
    """Source-to-target dependency edges from both ends of each item's latest lineage."""
    lin = latest_page_per(pages, "lineage", ["workspace_id", "item_id"], ok_only=True)
    up = lin.select(
        "workspace_id", "item_id", F.explode(F.try_variant_get("v", "$.upstreamItems", "array<variant>")).alias("u")
    ).select("workspace_id", vget("u", "id").alias("SourceId"), F.col("item_id").alias("TargetId"))
    down = lin.select(
        "workspace_id", "item_id", F.explode(F.try_variant_get("v", "$.downstreamItems", "array<variant>")).alias("d")
    ).select("workspace_id", F.col("item_id").alias("SourceId"), vget("d", "id").alias("TargetId"))
    edges = up.unionByName(down).distinct()
    types = listed_items(pages).select("workspace_id", "id", "type")
    src = types.select("workspace_id", F.col("id").alias("SourceId"), F.col("type").alias("SourceType"))
    tgt = types.select("workspace_id", F.col("id").alias("TargetId"), F.col("type").alias("TargetType"))
    out = edges.join(src, on=["workspace_id", "SourceId"], how="left").join(tgt, on=["workspace_id", "TargetId"], how="left")
    return out.select(
        F.col("workspace_id").alias("WorkspaceId"), "SourceId", "SourceType", "TargetId", "TargetType",
        F.lit("ItemDependency").alias("LineageType"),
    )


def semantic_models(pages: DataFrame, *, as_of) -> DataFrame:
    """Metadata row per semantic model in each workspace's latest listing."""
    m = listed_items(pages, as_of=as_of).filter(F.col("type") == "SemanticModel")
    return m.select(
        as_timestamp(as_of).alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("id").alias("DatasetId"),
        F.col("displayName").alias("DatasetName"),
        F.lit(None).cast("boolean").alias("IsRefreshable"),
        F.lit("Metadata").alias("RecordType"),
    )


def refresh_summary(pages: DataFrame, *, as_of, lookback_hours: float = 24) -> DataFrame:
    """Total, completed and failed refreshes per semantic model; zeros for models without any."""
    models = listed_items(pages, as_of=as_of).filter(F.col("type") == "SemanticModel").select(
        "workspace_id", F.col("id").alias("item_id"), F.col("displayName").alias("DatasetName")
    )
    recs = job_instance_records(pages, as_of=as_of).filter(F.col("RunId").isNotNull())
    newest = latest_by(
        recs.select("RunId", "workspace_id", "item_id", "Status", "JobType", "_job_type_present", "StartTime",
                    "fetched_at", "page_id", "Position"),
        ["RunId"], order=("fetched_at", "page_id", "Position"),
    )
    newest = newest.filter(~F.col("_job_type_present") | (F.col("JobType") == "DefaultDatasetRefresh"))
    newest = newest.filter(in_window(F.col("StartTime"), as_of, minutes=lookback_hours * 60))
    status = F.lower("Status")
    counts = newest.groupBy("workspace_id", "item_id").agg(
        F.count(F.lit(1)).alias("_t"), F.count_if(status == "completed").alias("_c"), F.count_if(status == "failed").alias("_f")
    )
    out = models.join(counts, on=["workspace_id", "item_id"], how="left")
    return out.select(
        as_timestamp(as_of).alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("item_id").alias("DatasetId"),
        "DatasetName",
        F.lit("RefreshSummary").alias("RecordType"),
        F.coalesce("_t", F.lit(0)).cast("long").alias("TotalRefreshes"),
        F.coalesce("_c", F.lit(0)).cast("long").alias("CompletedRefreshes"),
        F.coalesce("_f", F.lit(0)).cast("long").alias("FailedRefreshes"),
    )


def _typed_inventory(pages: DataFrame, types, metric: str, as_of) -> DataFrame:
    i = listed_items(pages, as_of=as_of).filter(F.col("type").isin(*types))
    return i.select(
        as_timestamp(as_of).alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("id").alias("ItemId"),
        F.col("displayName").alias("ItemName"),
        F.col("type").alias("ItemType"),
        F.col("description").alias("Description"),
        F.lit(metric).alias("MetricType"),
    )


def realtime_inventory(pages: DataFrame, *, as_of) -> DataFrame:
    """Eventhouses, KQL databases and eventstreams per workspace."""
    return _typed_inventory(pages, REALTIME_TYPES, "RealTimeIntelligence", as_of)


def ml_inventory(pages: DataFrame, *, as_of) -> DataFrame:
    """ML models and experiments per workspace."""
    return _typed_inventory(pages, ML_TYPES, "MLAI", as_of)


def mirroring_status(pages: DataFrame, *, as_of) -> DataFrame:
    """Replication status per mirrored database; Unknown whenever the status call failed."""
    dbs = listed_items(pages, as_of=as_of).filter(F.col("type") == "MirroredDatabase")
    st = latest_page_per(pages, "mirroring_status", ["workspace_id", "item_id"], as_of=as_of).select(
        "workspace_id", F.col("item_id").alias("id"), "fetched_at", "http_status", "v"
    )
    out = dbs.join(st, on=["workspace_id", "id"], how="left")
    ok = F.col("http_status") == 200
    return out.select(
        F.coalesce("fetched_at", as_timestamp(as_of)).alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        F.col("id").alias("MirrorId"),
        F.col("displayName").alias("MirrorName"),
        F.coalesce(F.when(ok, nonblank(vget("v", "status"))), F.lit("Unknown")).alias("Status"),
        F.when(ok, parse_iso(vget("v", "lastSyncTime"))).alias("LastSyncTime"),
        F.lit("Mirroring").alias("MetricType"),
    )


def item_details(pages: DataFrame, *, as_of, item_type: str | None = None) -> DataFrame:
    """Every listed item with its workspace name and capacity (optionally one type)."""
    items = listed_items(pages, as_of=as_of)
    if item_type is not None:
        items = items.filter(F.col("type") == item_type)
    ws = workspace_directory(pages, as_of=as_of, latest_call_only=True).select(
        F.col("WorkspaceId").alias("workspace_id"), "WorkspaceName", "CapacityId"
    )
    out = items.join(ws, on="workspace_id", how="left")
    return out.select(
        as_timestamp(as_of).alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        "WorkspaceName", "CapacityId",
        F.col("id").alias("ItemId"),
        F.col("displayName").alias("ItemName"),
        F.col("type").alias("ItemType"),
        F.col("description").alias("ItemDescription"),
        F.col("CapacityId").isNotNull().alias("IsOnDedicatedCapacity"),
    )


def workspace_inventory(pages: DataFrame, *, as_of) -> DataFrame:
    """Per workspace: item count and the sorted list of item types present."""
    ws = workspace_directory(pages, as_of=as_of, latest_call_only=True)
    items = listed_items(pages, as_of=as_of)
    per = items.groupBy(F.col("workspace_id").alias("WorkspaceId")).agg(
        F.count_distinct("id").alias("_n"), F.array_join(F.sort_array(F.collect_set("type")), ",").alias("_types")
    )
    out = ws.join(per, on="WorkspaceId", how="left")
    return out.select(
        as_timestamp(as_of).alias("TimeGenerated"),
        F.lit("Inventory").alias("EventType"),
        "WorkspaceId", "WorkspaceName", "WorkspaceType", "CapacityId",
        F.coalesce("_n", F.lit(0)).cast("int").alias("ItemCount"),
        F.coalesce("_types", F.lit("")).alias("ItemTypes"),
        F.col("CapacityId").isNotNull().alias("IsOnDedicatedCapacity"),
    )


def capacity_inventory(pages: DataFrame) -> DataFrame:
    """Capacities with SKU, region, state and the number of workspaces assigned to each."""
    caps = capacity_directory(pages)
    ws = workspace_directory(pages).filter(F.col("CapacityId").isNotNull())
    per = ws.groupBy("CapacityId").agg(F.count(F.lit(1)).alias("_n"))
    out = caps.join(per, on="CapacityId", how="left")
    return out.select(
        F.col("fetched_at").alias("TimeGenerated"),
        "CapacityId", "CapacityName", "CapacitySku", "Region", "State",
        F.coalesce("_n", F.lit(0)).cast("int").alias("WorkspaceCount"),
        F.lit("API").alias("MonitoringMethod"),
    )


# ----------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the landed tables.

_LATEST_ITEMS_SQL = f"""
calls AS (
    SELECT workspace_id, request_id, max(fetched_at) AS f, max(page_id) AS p FROM api_pages
    WHERE endpoint = 'items' AND http_status = 200 AND {utc('fetched_at')} <= {AS_OF} GROUP BY ALL
),
latest AS (SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY f DESC, p DESC) = 1),
items AS (
    SELECT p.workspace_id, json_extract_string(e.rec, '$.id') AS id, json_extract_string(e.rec, '$.displayName') AS name,
           json_extract_string(e.rec, '$.type') AS type
    FROM api_pages p JOIN latest l ON l.workspace_id = p.workspace_id AND l.request_id = p.request_id,
         unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'items' AND p.http_status = 200 AND json_extract_string(e.rec, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.workspace_id, json_extract_string(e.rec, '$.id')
                               ORDER BY p.page_no, e.pos) = 1
)
"""

GIT_STATUS_SQL = f"""
WITH g AS (
    SELECT * FROM api_pages WHERE endpoint = 'git_status' AND {utc('fetched_at')} <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT {utc('fetched_at')} AS TimeGenerated, workspace_id AS WorkspaceId,
       json_extract_string(body, '$.workspaceHead') AS WorkspaceHead,
       json_extract_string(body, '$.remoteCommitHash') AS RemoteCommitHash,
       CAST(coalesce(json_array_length(body, '$.changes'), 0) AS INTEGER) AS ChangeCount,
       CAST(coalesce((SELECT count(*) FROM unnest(CAST(json_extract(body, '$.changes') AS JSON[])) AS c(ch)
                      WHERE json_extract_string(ch, '$.conflictType') NOT IN ('', 'None')), 0) AS INTEGER) AS ConflictCount,
       json_extract_string(body, '$.gitProviderDetails.gitProviderType') AS GitProviderType,
       json_extract_string(body, '$.gitProviderDetails.repositoryName') AS RepositoryName,
       json_extract_string(body, '$.gitProviderDetails.branchName') AS BranchName
FROM g WHERE http_status = 200
"""

LINEAGE_DEGREES_SQL = f"""
WITH {_LATEST_ITEMS_SQL},
lin AS (
    SELECT workspace_id, item_id, http_status, body FROM api_pages
    WHERE endpoint = 'lineage' AND {utc('fetched_at')} <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY workspace_id, item_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT {AS_OF} AS TimeGenerated, i.workspace_id AS WorkspaceId, i.id AS ItemId, i.name AS ItemName, i.type AS ItemType,
       CAST(CASE WHEN l.http_status = 200 THEN coalesce(json_array_length(l.body, '$.upstreamItems'), 0) ELSE 0 END AS INTEGER) AS UpstreamCount,
       CAST(CASE WHEN l.http_status = 200 THEN coalesce(json_array_length(l.body, '$.downstreamItems'), 0) ELSE 0 END AS INTEGER) AS DownstreamCount
FROM items i LEFT JOIN lin l ON l.workspace_id = i.workspace_id AND l.item_id = i.id
"""

WORKSPACE_INVENTORY_SQL = f"""
WITH {_LATEST_ITEMS_SQL},
wcall AS (
    SELECT request_id FROM api_pages WHERE endpoint = 'workspaces' AND http_status = 200 AND {utc('fetched_at')} <= {AS_OF}
    GROUP BY request_id ORDER BY max(fetched_at) DESC, max(page_id) DESC LIMIT 1
),
ws AS (
    SELECT json_extract_string(e.rec, '$.id') AS id, json_extract_string(e.rec, '$.displayName') AS name,
           json_extract_string(e.rec, '$.type') AS type, json_extract_string(e.rec, '$.capacityId') AS cap
    FROM api_pages p JOIN wcall USING (request_id),
         unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'workspaces' AND p.http_status = 200
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(e.rec, '$.id') ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
),
per AS (
    SELECT workspace_id, count(DISTINCT id) AS n, string_agg(DISTINCT type, ',' ORDER BY type) AS types FROM items GROUP BY ALL
)
SELECT {AS_OF} AS TimeGenerated, 'Inventory' AS EventType, ws.id AS WorkspaceId, ws.name AS WorkspaceName,
       ws.type AS WorkspaceType, ws.cap AS CapacityId, CAST(coalesce(per.n, 0) AS INTEGER) AS ItemCount,
       coalesce(per.types, '') AS ItemTypes, ws.cap IS NOT NULL AS IsOnDedicatedCapacity
FROM ws LEFT JOIN per ON per.workspace_id = ws.id
"""

_ITEMS_WITH = f"WITH {_LATEST_ITEMS_SQL}"


def _typed_inventory_sql(types, metric: str) -> str:
    names = ", ".join(f"'{t}'" for t in types)
    return f"""
{_ITEMS_WITH.replace("json_extract_string(e.rec, '$.type') AS type", "json_extract_string(e.rec, '$.type') AS type, json_extract_string(e.rec, '$.description') AS description")}
SELECT {AS_OF} AS TimeGenerated, workspace_id AS WorkspaceId, id AS ItemId, name AS ItemName, type AS ItemType,
       description AS Description, '{metric}' AS MetricType
FROM items WHERE type IN ({names})
"""


REALTIME_INVENTORY_SQL = _typed_inventory_sql(REALTIME_TYPES, "RealTimeIntelligence")
ML_INVENTORY_SQL = _typed_inventory_sql(ML_TYPES, "MLAI")

SEMANTIC_MODELS_SQL = f"""
{_ITEMS_WITH}
SELECT {AS_OF} AS TimeGenerated, workspace_id AS WorkspaceId, id AS DatasetId, name AS DatasetName,
       CAST(NULL AS BOOLEAN) AS IsRefreshable, 'Metadata' AS RecordType
FROM items WHERE type = 'SemanticModel'
"""

LAKEHOUSE_INVENTORY_SQL = f"""
{_ITEMS_WITH},
detail AS (
    SELECT workspace_id, item_id, json_extract_string(body, '$.description') AS d FROM api_pages
    WHERE endpoint = 'lakehouse_detail' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY workspace_id, item_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT {AS_OF} AS TimeGenerated, i.workspace_id AS WorkspaceId, i.id AS LakehouseId, i.name AS LakehouseName,
       coalesce(d.d, '') AS Description
FROM items i LEFT JOIN detail d ON d.workspace_id = i.workspace_id AND d.item_id = i.id
WHERE i.type = 'Lakehouse'
"""

MIRRORING_STATUS_SQL = f"""
{_ITEMS_WITH},
st AS (
    SELECT workspace_id, item_id, {utc('fetched_at')} AS f, http_status, body FROM api_pages
    WHERE endpoint = 'mirroring_status' AND {utc('fetched_at')} <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY workspace_id, item_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT coalesce(st.f, {AS_OF}) AS TimeGenerated, i.workspace_id AS WorkspaceId, i.id AS MirrorId, i.name AS MirrorName,
       coalesce(CASE WHEN st.http_status = 200 THEN nullif(json_extract_string(st.body, '$.status'), '') END, 'Unknown') AS Status,
       CASE WHEN st.http_status = 200 THEN {iso_sql("json_extract_string(st.body, '$.lastSyncTime')")} END AS LastSyncTime,
       'Mirroring' AS MetricType
FROM items i LEFT JOIN st ON st.workspace_id = i.workspace_id AND st.item_id = i.id
WHERE i.type = 'MirroredDatabase'
"""

GIT_CHANGES_SQL = f"""
WITH g AS (
    SELECT * FROM api_pages WHERE endpoint = 'git_status' AND {utc('fetched_at')} <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT {utc('g.fetched_at')} AS TimeGenerated, g.workspace_id AS WorkspaceId, CAST(c.pos AS INTEGER) AS Position,
       json_extract_string(c.ch, '$.itemMetadata.itemIdentifier.objectId') AS ItemId,
       json_extract_string(c.ch, '$.itemMetadata.displayName') AS ItemName,
       json_extract_string(c.ch, '$.itemMetadata.itemType') AS ItemType,
       json_extract_string(c.ch, '$.workspaceChange') AS WorkspaceChange,
       json_extract_string(c.ch, '$.remoteChange') AS RemoteChange,
       json_extract_string(c.ch, '$.conflictType') AS ConflictType,
       json_extract_string(g.body, '$.gitProviderDetails.branchName') AS BranchName,
       json_extract_string(g.body, '$.remoteCommitHash') AS LastCommitSha
FROM g, unnest(CAST(json_extract(g.body, '$.changes') AS JSON[])) WITH ORDINALITY AS c(ch, pos)
WHERE g.http_status = 200 AND json_type(g.body, '$.changes') = 'ARRAY'
"""

LINEAGE_EDGES_SQL = """
WITH calls AS (
    SELECT workspace_id, request_id, max(fetched_at) AS f, max(page_id) AS p FROM api_pages
    WHERE endpoint = 'items' AND http_status = 200 GROUP BY ALL
),
latest AS (SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY f DESC, p DESC) = 1),
items AS (
    SELECT p.workspace_id, json_extract_string(e.rec, '$.id') AS id, json_extract_string(e.rec, '$.type') AS type
    FROM api_pages p JOIN latest l ON l.workspace_id = p.workspace_id AND l.request_id = p.request_id,
         unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'items' AND p.http_status = 200
    QUALIFY row_number() OVER (PARTITION BY p.workspace_id, json_extract_string(e.rec, '$.id') ORDER BY p.page_no, e.pos) = 1
),
lin AS (
    SELECT workspace_id, item_id, body FROM api_pages WHERE endpoint = 'lineage' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY workspace_id, item_id ORDER BY fetched_at DESC, page_id DESC) = 1
),
edges AS (
    SELECT workspace_id, json_extract_string(u, '$.id') AS SourceId, item_id AS TargetId
    FROM lin, unnest(CAST(json_extract(body, '$.upstreamItems') AS JSON[])) AS t(u)
    WHERE json_type(body, '$.upstreamItems') = 'ARRAY'
    UNION
    SELECT workspace_id, item_id, json_extract_string(d, '$.id')
    FROM lin, unnest(CAST(json_extract(body, '$.downstreamItems') AS JSON[])) AS t(d)
    WHERE json_type(body, '$.downstreamItems') = 'ARRAY'
)
SELECT e.workspace_id AS WorkspaceId, e.SourceId, s.type AS SourceType, e.TargetId, t.type AS TargetType,
       'ItemDependency' AS LineageType
FROM edges e LEFT JOIN items s ON s.workspace_id = e.workspace_id AND s.id = e.SourceId
LEFT JOIN items t ON t.workspace_id = e.workspace_id AND t.id = e.TargetId
"""

CAPACITY_INVENTORY_SQL = """
WITH caps AS (
    SELECT e.rec, p.fetched_at FROM api_pages p,
           unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'capacities' AND p.http_status = 200 AND json_extract_string(e.rec, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(e.rec, '$.id') ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
),
ws AS (
    SELECT e.rec FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'workspaces' AND p.http_status = 200 AND json_extract_string(e.rec, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(e.rec, '$.id') ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
),
per AS (SELECT json_extract_string(rec, '$.capacityId') AS cap, count(*) AS n FROM ws GROUP BY 1)
SELECT timezone('UTC', caps.fetched_at) AS TimeGenerated, json_extract_string(caps.rec, '$.id') AS CapacityId,
       json_extract_string(caps.rec, '$.displayName') AS CapacityName, json_extract_string(caps.rec, '$.sku') AS CapacitySku,
       json_extract_string(caps.rec, '$.region') AS Region, json_extract_string(caps.rec, '$.state') AS State,
       CAST(coalesce(per.n, 0) AS INTEGER) AS WorkspaceCount, 'API' AS MonitoringMethod
FROM caps LEFT JOIN per ON per.cap = json_extract_string(caps.rec, '$.id')
"""

ITEM_DETAILS_SQL = f"""
{_ITEMS_WITH.replace("json_extract_string(e.rec, '$.type') AS type", "json_extract_string(e.rec, '$.type') AS type, json_extract_string(e.rec, '$.description') AS description")},
wcall AS (
    SELECT request_id FROM api_pages WHERE endpoint = 'workspaces' AND http_status = 200 AND {utc('fetched_at')} <= {AS_OF}
    GROUP BY request_id ORDER BY max(fetched_at) DESC, max(page_id) DESC LIMIT 1
),
ws AS (
    SELECT json_extract_string(e.rec, '$.id') AS id, json_extract_string(e.rec, '$.displayName') AS name,
           json_extract_string(e.rec, '$.capacityId') AS cap
    FROM api_pages p JOIN wcall USING (request_id),
         unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'workspaces' AND p.http_status = 200
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(e.rec, '$.id') ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
)
SELECT {AS_OF} AS TimeGenerated, i.workspace_id AS WorkspaceId, ws.name AS WorkspaceName, ws.cap AS CapacityId,
       i.id AS ItemId, i.name AS ItemName, i.type AS ItemType, i.description AS ItemDescription,
       ws.cap IS NOT NULL AS IsOnDedicatedCapacity
FROM items i LEFT JOIN ws ON ws.id = i.workspace_id
"""

REFRESH_SUMMARY_SQL = f"""
{_ITEMS_WITH},
recs AS (
    SELECT p.workspace_id, p.item_id, e.rec FROM api_pages p,
           unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'job_instances' AND p.http_status = 200 AND json_valid(p.body) AND {utc('p.fetched_at')} <= {AS_OF}
      AND json_extract_string(e.rec, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(e.rec, '$.id')
                               ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
),
kept AS (
    SELECT workspace_id, item_id, lower(json_extract_string(rec, '$.status')) AS s FROM recs
    WHERE (NOT json_exists(rec, '$.jobType') OR json_extract_string(rec, '$.jobType') = 'DefaultDatasetRefresh')
      AND {iso_sql("json_extract_string(rec, '$.startTimeUtc')")} BETWEEN {AS_OF} - INTERVAL 24 HOURS AND {AS_OF}
),
counts AS (
    SELECT workspace_id, item_id, count(*) AS t, count(*) FILTER (WHERE s = 'completed') AS c,
           count(*) FILTER (WHERE s = 'failed') AS f FROM kept GROUP BY ALL
)
SELECT {AS_OF} AS TimeGenerated, i.workspace_id AS WorkspaceId, i.id AS DatasetId, i.name AS DatasetName,
       'RefreshSummary' AS RecordType, coalesce(c.t, 0) AS TotalRefreshes, coalesce(c.c, 0) AS CompletedRefreshes,
       coalesce(c.f, 0) AS FailedRefreshes
FROM items i LEFT JOIN counts c ON c.workspace_id = i.workspace_id AND c.item_id = i.id
WHERE i.type = 'SemanticModel'
"""
