"""Audit events (user activity) and the reports over them.

Audit days are pulled per workspace and UTC day, sometimes days late or
twice, so every table here keeps one row per event id. The busiest
principal (a scheduler service account) can hold a large share of events;
per-user counts are a two-level aggregation whose first level is combined
map-side, so that account never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.functions.reference_sql import AS_OF, iso_sql
from opslens.functions.timefmt import as_timestamp, parse_iso, utc_date
from opslens.functions.values import nonblank, vget
from opslens.operators.runs import in_window
from opslens.sources.catalog import latest_by, latest_call
from opslens.sources.pages import listing_records, pages_of

_EVENT_ORDER = ("fetched_at", "page_id", "Position")


def audit_events(pages: DataFrame) -> DataFrame:
    """Elements of 200 ``activity_events`` pages, with page keys kept."""
    return listing_records(pages, "activity_events", envelope="activityEventEntities")


def _time_generated(as_of):
    return F.coalesce(parse_iso(vget("v", "CreationTime")), as_timestamp(as_of))


_ACTIVITY_COLUMNS = [
    "TimeGenerated", "WorkspaceId", "ActivityId", "UserId", "UserKey", "Activity", "Operation", "IsSuccess",
    "RequestId", "Workload", "ClientIP", "OrganizationId", "CreationTime", "ItemName", "WorkspaceName", "ItemType",
    "ObjectId", "ArtifactId", "ArtifactName", "CapacityId", "CapacityName",
]


def ingest_user_activity(pages: DataFrame, *, as_of, lookback_hours: float | None = 24) -> DataFrame:
    """Typed user-activity table: one row per event id within the lookback.

    The event's own workspace id wins over the page's unless it is absent
    or empty; the workspace name takes the first non-empty spelling.
    """
    e = audit_events(pages)

    def s(key):
        return vget("v", key)

    rows = e.select(
        _time_generated(as_of).alias("TimeGenerated"),
        F.coalesce(nonblank(s("WorkspaceId")), F.col("workspace_id")).alias("WorkspaceId"),
        s("Id").alias("ActivityId"),
        s("UserId").alias("UserId"),
        s("UserKey").alias("UserKey"),
        s("Activity").alias("Activity"),
        s("Operation").alias("Operation"),
        vget("v", "IsSuccess", "boolean").alias("IsSuccess"),
        s("RequestId").alias("RequestId"),
        s("Workload").alias("Workload"),
        s("ClientIP").alias("ClientIP"),
        s("OrganizationId").alias("OrganizationId"),
        parse_iso(s("CreationTime")).alias("CreationTime"),
        s("ItemName").alias("ItemName"),
        F.coalesce(nonblank(s("WorkSpaceName")), nonblank(s("WorkspaceName"))).alias("WorkspaceName"),
        s("ItemType").alias("ItemType"),
        s("ObjectId").alias("ObjectId"),
        s("ArtifactId").alias("ArtifactId"),
        s("ArtifactName").alias("ArtifactName"),
        s("CapacityId").alias("CapacityId"),
        s("CapacityName").alias("CapacityName"),
        *[F.col(c) for c in _EVENT_ORDER],
    )
    rows = rows.filter(in_window(F.col("TimeGenerated"), as_of, minutes=lookback_hours and lookback_hours * 60))
    rows = latest_by(rows.filter(F.col("ActivityId").isNotNull()), ["ActivityId"], order=_EVENT_ORDER)
    return rows.select(*_ACTIVITY_COLUMNS)


_WIDE_STRINGS = [
    "Operation", "OrganizationId", "UserKey", "Workload", "UserId", "ClientIP", "UserAgent", "Activity",
    "ActivityType", "RequestId", "ArtifactId", "ArtifactName", "ItemName", "WorkspaceId", "WorkspaceName",
    "CapacityId", "CapacityName", "AppName", "ObjectId", "DatasetName", "ReportName", "ReportType",
    "AppReportId", "DistributionMethod", "ConsumptionMethod",
]

_WIDE_ORDER = [
    "TimeGenerated", "ActivityId", "RecordType", "CreationTime", "Operation", "OrganizationId", "UserType",
    "UserKey", "Workload", "UserId", "ClientIP", "UserAgent", "Activity", "ActivityType", "IsSuccess",
    "RequestId", "ArtifactId", "ArtifactName", "ItemName", "WorkspaceId", "WorkspaceName", "CapacityId",
    "CapacityName", "AppName", "ObjectId", "DatasetName", "ReportName", "ReportType", "AppReportId",
    "DistributionMethod", "ConsumptionMethod",
]


def ingest_user_activity_wide(pages: DataFrame, *, as_of, lookback_hours: float = 24, columns: Sequence[str] = _WIDE_ORDER,
                              where: str | None = None) -> DataFrame:
    """Wide audit table (user agent, report, app, consumption), fields taken as named.

    Copies of an event are equal, so ``where`` is applied before they are merged, and
    only ``columns`` are shuffled for it.
    """
    e = audit_events(pages)
    cols = {c: vget("v", c) for c in _WIDE_STRINGS}
    cols.update(
        TimeGenerated=_time_generated(as_of),
        ActivityId=vget("v", "Id"),
        RecordType=vget("v", "RecordType", "int"),
        UserType=vget("v", "UserType", "int"),
        CreationTime=parse_iso(vget("v", "CreationTime")),
        IsSuccess=vget("v", "IsSuccess", "boolean"),
    )
    rows = e.select(*[cols[c].alias(c) for c in _WIDE_ORDER], *[F.col(c) for c in _EVENT_ORDER])
    rows = rows.filter(in_window(F.col("TimeGenerated"), as_of, minutes=lookback_hours and lookback_hours * 60))
    rows = rows.filter(F.col("ActivityId").isNotNull()).filter(where or "true")
    return latest_by(rows.select(*{"ActivityId", *columns, *_EVENT_ORDER}), ["ActivityId"], order=_EVENT_ORDER).select(*columns)


def workspace_access_fallback(pages: DataFrame, *, as_of, workspaces: Sequence[str] = (), first_n: int = 10) -> DataFrame:
    """Synthetic ``WorkspaceViewed`` rows for reachable workspaces, for tenants without audit access.

    Opt-in: each row is flagged ``Synthetic``. With no ids given, the first
    ``first_n`` workspaces of the latest tenant listing (response order) are
    used. A workspace is reachable when a 200 plain or admin workspace page
    was fetched by ``as_of``.
    """
    spark = pages.sparkSession
    if workspaces:
        chosen = spark.createDataFrame([(w,) for w in dict.fromkeys(workspaces)], "WorkspaceId string")
    else:
        listing = listing_records(latest_call(pages, "workspaces", scope=[]), "workspaces")
        chosen = (
            listing.select(vget("v", "id").alias("WorkspaceId"), "page_no", "Position")
            .filter(F.col("WorkspaceId").isNotNull())
            .orderBy("page_no", "Position")
            .limit(first_n)
            .select("WorkspaceId")
            .distinct()
        )
    reach = pages_of(pages, ["workspace", "workspace_admin"], as_of=as_of).select(
        F.col("workspace_id").alias("WorkspaceId"),
        vget(F.try_parse_json("body"), "displayName").alias("_name"),
        "fetched_at",
        "page_id",
    )
    latest = latest_by(reach, ["WorkspaceId"])
    out = chosen.join(latest, on="WorkspaceId", how="inner")
    return out.select(
        as_timestamp(as_of).alias("TimeGenerated"),
        "WorkspaceId",
        F.coalesce("_name", F.lit("Unknown")).alias("WorkspaceName"),
        F.lit("WorkspaceViewed").alias("Operation"),
        F.lit("WorkspaceViewed").alias("ActivityType"),
        F.lit("WorkspaceAccess").alias("Activity"),
        F.lit("WorkspaceAccess").alias("RecordType"),
        F.lit("ServicePrincipal").alias("UserId"),
        F.lit("ServicePrincipal").alias("UserType"),
        F.lit("PowerBI").alias("Workload"),
        F.lit(True).alias("Synthetic"),
    )


def activity_type_counts(pages: DataFrame, *, as_of, lookback_hours: float = 720) -> DataFrame:
    """Audit events per activity type (``ActivityType``, else ``Activity``)."""
    wide = ingest_user_activity_wide(pages, as_of=as_of, lookback_hours=lookback_hours, columns=["ActivityType", "Activity"])
    typed = wide.select(F.coalesce("ActivityType", "Activity").alias("ActivityType"))
    return typed.groupBy("ActivityType").agg(F.count(F.lit(1)).alias("Events"))


def user_activity_by_day(pages: DataFrame, *, as_of, lookback_hours: float = 720) -> DataFrame:
    """Daily activity per workspace: events, distinct users, failures and the top user's share."""
    ua = ingest_user_activity(pages, as_of=as_of, lookback_hours=lookback_hours)
    ua = ua.select(
        "WorkspaceId",
        utc_date("TimeGenerated").alias("Day"),
        F.lower("UserId").alias("_user"),
        "IsSuccess",
    )
    per_user = ua.groupBy("WorkspaceId", "Day", "_user").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("IsSuccess") == F.lit(False)).alias("_failed")
    )
    g = per_user.groupBy("WorkspaceId", "Day").agg(
        F.sum("_n").alias("Events"),
        F.count("_user").alias("Users"),
        F.sum("_failed").alias("Failures"),
        F.max(F.when(F.col("_user").isNotNull(), F.col("_n"))).alias("_top"),
    )
    return g.select(
        "WorkspaceId",
        "Day",
        F.col("Events").cast("long").alias("Events"),
        F.col("Users").cast("long").alias("Users"),
        F.col("Failures").cast("long").alias("Failures"),
        (F.col("_top") / F.col("Events")).alias("TopUserShare"),
    )


# ----------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the landed tables.

def _events_sql(lookback_hours: float) -> str:
    created = iso_sql("json_extract_string(e.rec, '$.CreationTime')")
    tg = f"coalesce({created}, {AS_OF})"
    return f"""
WITH ev AS (
    SELECT p.workspace_id AS page_ws, e.rec, {tg} AS TimeGenerated
    FROM api_pages p,
         unnest(CAST(json_extract(p.body, '$.activityEventEntities') AS JSON[])) AS e(rec)
    WHERE p.endpoint = 'activity_events' AND p.http_status = 200 AND json_valid(p.body)
      AND json_type(p.body, '$.activityEventEntities') = 'ARRAY'
),
ua AS (
    SELECT TimeGenerated,
           coalesce(nullif(json_extract_string(rec, '$.WorkspaceId'), ''), page_ws) AS WorkspaceId,
           json_extract_string(rec, '$.Id') AS ActivityId,
           json_extract_string(rec, '$.UserId') AS UserId,
           TRY_CAST(json_extract(rec, '$.IsSuccess') AS BOOLEAN) AS IsSuccess
    FROM ev
    WHERE TimeGenerated >= {AS_OF} - INTERVAL {int(lookback_hours)} HOURS AND TimeGenerated <= {AS_OF}
      AND json_extract_string(rec, '$.Id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(rec, '$.Id') ORDER BY TimeGenerated) = 1
)
"""


USER_ACTIVITY_BY_DAY_SQL = _events_sql(720) + """,
per_user AS (
    SELECT WorkspaceId, CAST(TimeGenerated AS DATE) AS Day, lower(UserId) AS u, count(*) AS n,
           count(*) FILTER (WHERE IsSuccess = false) AS failed
    FROM ua GROUP BY ALL
)
SELECT WorkspaceId, Day, sum(n) AS Events, count(u) AS Users, sum(failed) AS Failures,
       max(CASE WHEN u IS NOT NULL THEN n END) / sum(n) AS TopUserShare
FROM per_user GROUP BY WorkspaceId, Day
"""

_UA_STRINGS = ["UserId", "UserKey", "Activity", "Operation"]


def _wide_sql(lookback_hours: int) -> str:
    created = iso_sql("json_extract_string(e.rec, '$.CreationTime')")
    cols = ",\n           ".join(
        f"json_extract_string(rec, '$.{c}') AS {c}" for c in _WIDE_STRINGS
    )
    return f"""
WITH ev AS (
    SELECT e.rec, coalesce({created}, {AS_OF}) AS TimeGenerated, {created} AS CreationTime
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.activityEventEntities') AS JSON[])) AS e(rec)
    WHERE p.endpoint = 'activity_events' AND p.http_status = 200 AND json_valid(p.body)
      AND json_type(p.body, '$.activityEventEntities') = 'ARRAY'
),
wide AS (
    SELECT TimeGenerated, json_extract_string(rec, '$.Id') AS ActivityId,
           TRY_CAST(json_extract(rec, '$.RecordType') AS INTEGER) AS RecordType, CreationTime,
           TRY_CAST(json_extract(rec, '$.UserType') AS INTEGER) AS UserType,
           TRY_CAST(json_extract(rec, '$.IsSuccess') AS BOOLEAN) AS IsSuccess,
           {cols}
    FROM ev
    WHERE TimeGenerated >= {AS_OF} - INTERVAL {lookback_hours} HOURS AND TimeGenerated <= {AS_OF}
      AND json_extract_string(rec, '$.Id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(rec, '$.Id') ORDER BY TimeGenerated) = 1
)
"""


INGEST_USER_ACTIVITY_WIDE_SQL = _wide_sql(24) + f"SELECT {', '.join(_WIDE_ORDER)} FROM wide"

ACTIVITY_TYPE_COUNTS_SQL = _wide_sql(720) + """
SELECT coalesce(ActivityType, Activity) AS ActivityType, count(*) AS Events FROM wide GROUP BY 1
"""

INGEST_USER_ACTIVITY_SQL = _events_sql(24).replace(
    "TRY_CAST(json_extract(rec, '$.IsSuccess') AS BOOLEAN) AS IsSuccess",
    "TRY_CAST(json_extract(rec, '$.IsSuccess') AS BOOLEAN) AS IsSuccess, rec",
) + f"""
SELECT TimeGenerated, WorkspaceId, ActivityId, UserId, json_extract_string(rec, '$.UserKey') AS UserKey,
       json_extract_string(rec, '$.Activity') AS Activity, json_extract_string(rec, '$.Operation') AS Operation, IsSuccess,
       json_extract_string(rec, '$.RequestId') AS RequestId, json_extract_string(rec, '$.Workload') AS Workload,
       json_extract_string(rec, '$.ClientIP') AS ClientIP, json_extract_string(rec, '$.OrganizationId') AS OrganizationId,
       {iso_sql("json_extract_string(rec, '$.CreationTime')")} AS CreationTime,
       json_extract_string(rec, '$.ItemName') AS ItemName,
       coalesce(nullif(json_extract_string(rec, '$.WorkSpaceName'), ''), nullif(json_extract_string(rec, '$.WorkspaceName'), ''))
           AS WorkspaceName,
       json_extract_string(rec, '$.ItemType') AS ItemType, json_extract_string(rec, '$.ObjectId') AS ObjectId,
       json_extract_string(rec, '$.ArtifactId') AS ArtifactId, json_extract_string(rec, '$.ArtifactName') AS ArtifactName,
       json_extract_string(rec, '$.CapacityId') AS CapacityId, json_extract_string(rec, '$.CapacityName') AS CapacityName
FROM ua
"""

WORKSPACE_ACCESS_FALLBACK_SQL = f"""
WITH wcall AS (
    SELECT request_id FROM api_pages WHERE endpoint = 'workspaces' AND http_status = 200
    GROUP BY request_id ORDER BY max(fetched_at) DESC, max(page_id) DESC LIMIT 1
),
chosen AS (
    SELECT DISTINCT id FROM (
        SELECT json_extract_string(e.rec, '$.id') AS id FROM api_pages p JOIN wcall USING (request_id),
               unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
        WHERE p.endpoint = 'workspaces' AND p.http_status = 200 AND json_extract_string(e.rec, '$.id') IS NOT NULL
        ORDER BY p.page_no, e.pos LIMIT 10
    )
),
reach AS (
    SELECT workspace_id, json_extract_string(body, '$.displayName') AS name FROM api_pages
    WHERE endpoint IN ('workspace', 'workspace_admin') AND http_status = 200 AND timezone('UTC', fetched_at) <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT {AS_OF} AS TimeGenerated, c.id AS WorkspaceId, coalesce(r.name, 'Unknown') AS WorkspaceName,
       'WorkspaceViewed' AS Operation, 'WorkspaceViewed' AS ActivityType, 'WorkspaceAccess' AS Activity,
       'WorkspaceAccess' AS RecordType, 'ServicePrincipal' AS UserId, 'ServicePrincipal' AS UserType, 'PowerBI' AS Workload,
       true AS Synthetic
FROM chosen c JOIN reach r ON r.workspace_id = c.id
"""
