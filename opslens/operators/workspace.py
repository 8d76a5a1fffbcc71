"""Workspace configuration, role assignments, and the security reports and
alerts over them.

Each admin-view poll of a workspace gives one configuration row. When the
caller is not an admin (403) the plain view fetched right after it is used
instead, with a note that the data is limited. Matching a 403 to the next
plain-view page is an interval join; it is keyed on (workspace, minute
bucket) so even a workspace holding a large share of polls is spread over
many join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.reference_sql import AS_OF, utc
from opslens.functions.timefmt import as_timestamp
from opslens.functions.values import is_public, vget, vpresent
from opslens.operators.runs import in_window
from opslens.sources.pages import listing_records

LIMITED_NOTE = "Limited data - requires admin permissions for full workspace config"
FALLBACK_WINDOW_SECONDS = 60
BASELINE_DAYS = 7  # how far back a workspace's earlier settings count

_CONFIG_COLUMNS = [
    "TimeGenerated", "WorkspaceId", "WorkspaceName", "WorkspaceType", "State", "CapacityId",
    "OneLakeAccessEnabled", "OneLakeAccessPointEnabled", "PublicInternetAccess", "ReadOnlyState",
    "ManagedVirtualNetwork", "GitEnabled", "GitConnectionId", "GitRepositoryUrl", "DataClassification",
    "SensitivityLabel", "IsCompliant", "IsOnDedicatedCapacity", "CreatedDate", "ModifiedDate", "Description",
    "MetricType", "Note",
]

# Output column, JSON path, type; a missing key takes the type's blank default.
_CONFIG_FIELDS = [
    ("WorkspaceName", "displayName", "string"),
    ("WorkspaceType", "type", "string"),
    ("State", "state", "string"),
    ("CapacityId", "capacityId", "string"),
    ("OneLakeAccessEnabled", "oneLakeAccessEnabled", "boolean"),
    ("OneLakeAccessPointEnabled", "settings.oneLakeAccessPointEnabled", "boolean"),
    ("PublicInternetAccess", "settings.publicInternetAccess", "string"),
    ("ReadOnlyState", "settings.readOnlyState", "boolean"),
    ("ManagedVirtualNetwork", "settings.managedVirtualNetwork", "string"),
    ("GitEnabled", "settings.gitEnabled", "boolean"),
    ("GitConnectionId", "gitConnection.gitConnectionId", "string"),
    ("GitRepositoryUrl", "gitConnection.repositoryUrl", "string"),
    ("DataClassification", "dataClassification", "string"),
    ("SensitivityLabel", "sensitivityLabel.labelId", "string"),
    ("IsCompliant", "complianceFlags.isCompliant", "boolean"),
    ("IsOnDedicatedCapacity", "isOnDedicatedCapacity", "boolean"),
    ("CreatedDate", "createdDate", "string"),
    ("ModifiedDate", "modifiedDate", "string"),
    ("Description", "description", "string"),
]


def _defaulted(v, path, type_):
    blank = F.lit("") if type_ == "string" else F.lit(False)
    return F.when(vpresent(v, path), vget(v, path, type_)).otherwise(blank)


def _config_from(df: DataFrame, note) -> DataFrame:
    v = F.col("v")
    fields = [_defaulted(v, path, t).alias(name) for name, path, t in _CONFIG_FIELDS]
    return df.select(
        F.col("fetched_at").alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        *fields,
        F.lit("WorkspaceConfig").alias("MetricType"),
        note.alias("Note"),
        "page_id",
    )


def workspace_config_rows(pages: DataFrame) -> DataFrame:
    """Configuration rows with the page id of the used page kept."""
    polls = pages.filter(F.col("endpoint") == "workspace_admin").select(
        "workspace_id", "fetched_at", "page_id", "http_status", "body"
    )
    admin_ok = polls.filter(F.col("http_status") == 200).withColumn("v", F.try_parse_json("body"))
    admin_rows = _config_from(admin_ok.filter(F.col("v").isNotNull()), F.lit(None).cast("string"))

    denied = polls.filter(F.col("http_status") == 403).select(
        "workspace_id", F.col("fetched_at").alias("_denied_at"), F.col("page_id").alias("_denied_page")
    )
    bucket = F.floor(F.unix_seconds(F.col("_denied_at")) / FALLBACK_WINDOW_SECONDS)
    denied = denied.withColumn("_bucket", F.explode(F.array(bucket, bucket + 1)))
    plain = pages.filter(F.col("endpoint") == "workspace").select(
        "workspace_id", "fetched_at", "page_id", "http_status", "body",
        F.floor(F.unix_seconds("fetched_at") / FALLBACK_WINDOW_SECONDS).alias("_bucket"),
    )
    cand = denied.join(plain, on=["workspace_id", "_bucket"], how="inner").filter(
        (F.col("fetched_at") >= F.col("_denied_at"))
        & (F.col("fetched_at") <= F.col("_denied_at") + F.make_dt_interval(secs=F.lit(FALLBACK_WINDOW_SECONDS)))
    )
    nxt = cand.groupBy("workspace_id", "_denied_page").agg(
        F.min_by(F.struct("fetched_at", "page_id", "http_status", "body"), F.struct("fetched_at", "page_id")).alias("_n")
    )
    used = nxt.select("workspace_id", "_n.*").filter(F.col("http_status") == 200).withColumn(
        "v", F.try_parse_json("body")
    )
    fallback_rows = _config_from(used.filter(F.col("v").isNotNull()), F.lit(LIMITED_NOTE))
    return admin_rows.unionByName(fallback_rows)


def workspace_config(pages: DataFrame) -> DataFrame:
    """The 23-column workspace configuration table, one row per settings poll."""
    return workspace_config_rows(pages).select(*_CONFIG_COLUMNS)


def permissions(pages: DataFrame) -> DataFrame:
    """Workspace role assignments, one row per assignment and daily poll."""
    r = listing_records(pages, "role_assignments")
    null = F.lit(None).cast("string")
    return r.select(
        F.col("fetched_at").alias("TimeGenerated"),
        F.col("workspace_id").alias("WorkspaceId"),
        null.alias("CapacityId"),
        null.alias("ItemId"),
        null.alias("ItemName"),
        null.alias("ItemType"),
        vget("v", "principal.id").alias("PrincipalId"),
        vget("v", "principal.type").alias("PrincipalType"),
        vget("v", "principal.displayName").alias("PrincipalDisplayName"),
        vget("v", "principal.userDetails.userPrincipalName").alias("PrincipalName"),
        vget("v", "role").alias("Role"),
        F.lit("Workspace").alias("AssignmentType"),
    )


def recent_config(pages: DataFrame, as_of, minutes: float) -> DataFrame:
    """Configuration rows of the last ``minutes``.

    Only pages of that time are read, and those of the minute before it, in
    which a denied poll may have its fallback inside.
    """
    near = pages.filter(in_window(F.col("fetched_at"), as_of, minutes=minutes + FALLBACK_WINDOW_SECONDS / 60))
    return workspace_config(near).filter(in_window(F.col("TimeGenerated"), as_of, minutes=minutes, lower_inclusive=False))


def access_point_status(pages: DataFrame, *, as_of) -> DataFrame:
    """Last day's access settings, one row per poll."""
    c = recent_config(pages, as_of, 24 * 60)
    return c.select(
        "TimeGenerated", "WorkspaceName", "WorkspaceId", "OneLakeAccessEnabled", "OneLakeAccessPointEnabled",
        "PublicInternetAccess", "IsOnDedicatedCapacity",
    )


_TRACKED = ["OneLakeAccessEnabled", "GitEnabled", "PublicInternetAccess", "DataClassification", "IsOnDedicatedCapacity"]


def busiest_config_workspace(pages: DataFrame) -> DataFrame:
    """The workspace with the most admin-view polls (ties: smallest id), as a one-row DataFrame."""
    polls = pages.filter(F.col("endpoint") == "workspace_admin").groupBy(F.col("workspace_id").alias("WorkspaceId"))
    return polls.count().orderBy(F.col("count").desc(), F.col("WorkspaceId")).limit(1).select("WorkspaceId")


def config_history(pages: DataFrame, *, workspace_id: str | None = None) -> DataFrame:
    """One workspace's settings over time, flagging polls where a tracked setting changed.

    Without an id, the workspace with the most admin-view polls is shown.
    """
    c = workspace_config_rows(pages)
    if workspace_id is None:
        c = c.join(F.broadcast(busiest_config_workspace(pages)), "WorkspaceId", "left_semi")
    else:
        c = c.filter(F.col("WorkspaceId") == workspace_id)
    w = Window.partitionBy("WorkspaceId").orderBy("TimeGenerated", "page_id")
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    same = [F.lag(x).over(w).eqNullSafe(F.col(x)) for x in _TRACKED]
    all_same = same[0]
    for s in same[1:]:
        all_same = all_same & s
    out = c.withColumn("Changed", ~has_prev | ~all_same)
    return out.select("TimeGenerated", *_TRACKED, "Changed")


def access_point_workspaces(pages: DataFrame, *, as_of) -> DataFrame:
    """Workspaces with the access point on in the last 7 days: last seen, distinct capacities."""
    c = recent_config(pages, as_of, 7 * 24 * 60).filter(F.col("OneLakeAccessPointEnabled") == F.lit(True))
    return c.groupBy("WorkspaceName", "WorkspaceId", "PublicInternetAccess").agg(
        F.max("TimeGenerated").alias("LastSeen"), F.count_distinct("CapacityId").alias("CapacityCount")
    )


def exposure_counts(pages: DataFrame, *, as_of) -> DataFrame:
    """Last day's rows with public or lake access on, per workspace name and public-access value."""
    c = recent_config(pages, as_of, 24 * 60)
    c = c.filter(is_public("PublicInternetAccess") | F.coalesce(F.col("OneLakeAccessEnabled"), F.lit(False)))
    return c.groupBy("WorkspaceName", "PublicInternetAccess").agg(F.count(F.lit(1)).alias("Rows"))


def access_point_baseline(config: DataFrame, *, as_of) -> DataFrame:
    """Workspaces seen with the access point off between 7 days and 1 day before ``as_of``."""
    hi = as_timestamp(as_of)
    b = config.filter(
        (F.col("TimeGenerated") > hi - F.make_dt_interval(days=F.lit(BASELINE_DAYS)))
        & (F.col("TimeGenerated") < hi - F.make_dt_interval(days=F.lit(1)))
        & (F.col("OneLakeAccessPointEnabled") == F.lit(False))
    )
    return b.select("WorkspaceId").distinct()


def flag_access_point_enabled(recent: DataFrame, baseline: DataFrame) -> DataFrame:
    """Recent rows with the access point on in a workspace of the baseline."""
    hits = recent.filter(F.col("OneLakeAccessPointEnabled") == F.lit(True)).join(baseline, "WorkspaceId", "left_semi")
    return hits.select(
        "TimeGenerated", "WorkspaceName", "WorkspaceId", "OneLakeAccessEnabled", "OneLakeAccessPointEnabled",
        "PublicInternetAccess",
        F.lit("High").alias("AlertSeverity"),
        F.lit("OAP was enabled on a workspace that previously had it disabled").alias("AlertDescription"),
    )


def alert_access_point_enabled(pages: DataFrame, *, as_of, recent_minutes: float = 60) -> DataFrame:
    """High alert: the access point is on now where it was off between 7 days and 1 day ago."""
    baseline = access_point_baseline(recent_config(pages, as_of, BASELINE_DAYS * 24 * 60), as_of=as_of)
    return flag_access_point_enabled(recent_config(pages, as_of, recent_minutes), baseline)


def flag_public_access(recent: DataFrame) -> DataFrame:
    hits = recent.filter(is_public("PublicInternetAccess") & (F.col("OneLakeAccessEnabled") == F.lit(True)))
    return hits.select(
        "TimeGenerated", "WorkspaceName", "WorkspaceId", "PublicInternetAccess", "OneLakeAccessPointEnabled",
        "SensitivityLabel",
        F.lit("Medium").alias("AlertSeverity"),
        F.lit("Workspace has both Public Internet Access and OneLake Access enabled").alias("AlertDescription"),
    )


def alert_public_access(pages: DataFrame, *, as_of, recent_minutes: float = 60) -> DataFrame:
    """Medium alert: recent rows with both public internet access and lake access on."""
    return flag_public_access(recent_config(pages, as_of, recent_minutes))


def flag_missing_label(recent: DataFrame) -> DataFrame:
    label = F.col("SensitivityLabel")
    unlabeled = label.isNull() | label.isin("", "N/A")
    exposed = (F.col("OneLakeAccessEnabled") == F.lit(True)) | is_public("PublicInternetAccess")
    return recent.filter(unlabeled & exposed).select(
        "TimeGenerated", "WorkspaceName", "WorkspaceId", "OneLakeAccessEnabled", "PublicInternetAccess",
        F.lit("Low").alias("AlertSeverity"),
        F.lit("Workspace with data access features enabled but no sensitivity label").alias("AlertDescription"),
    )


def alert_missing_label(pages: DataFrame, *, as_of, recent_minutes: float = 24 * 60) -> DataFrame:
    """Low alert: data access features on but no sensitivity label."""
    return flag_missing_label(recent_config(pages, as_of, recent_minutes))


# ----------------------------------------------------------- reference SQL
# DuckDB statement of the same result over the landed tables.

PERMISSIONS_SQL = f"""
SELECT {utc('p.fetched_at')} AS TimeGenerated, p.workspace_id AS WorkspaceId,
       CAST(NULL AS VARCHAR) AS CapacityId, CAST(NULL AS VARCHAR) AS ItemId, CAST(NULL AS VARCHAR) AS ItemName,
       CAST(NULL AS VARCHAR) AS ItemType,
       json_extract_string(e.rec, '$.principal.id') AS PrincipalId,
       json_extract_string(e.rec, '$.principal.type') AS PrincipalType,
       json_extract_string(e.rec, '$.principal.displayName') AS PrincipalDisplayName,
       json_extract_string(e.rec, '$.principal.userDetails.userPrincipalName') AS PrincipalName,
       json_extract_string(e.rec, '$.role') AS Role, 'Workspace' AS AssignmentType
FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) AS e(rec)
WHERE p.endpoint = 'role_assignments' AND p.http_status = 200 AND json_valid(p.body)
  AND json_type(p.body, '$.value') = 'ARRAY'
"""

_CONFIG_FIELDS_SQL = ",\n".join(
    "CASE WHEN json_exists(b, '$.{p}') THEN {get} ELSE {blank} END AS {n}".format(
        p=path,
        get=(f"json_extract_string(b, '$.{path}')" if t == "string"
             else f"TRY_CAST(json_extract(b, '$.{path}') AS BOOLEAN)"),
        blank=("''" if t == "string" else "false"),
        n=name,
    )
    for name, path, t in _CONFIG_FIELDS
)

WORKSPACE_CONFIG_SQL = f"""
WITH polls AS (
    SELECT workspace_id, page_id, {utc('fetched_at')} AS fetched_at, http_status, body
    FROM api_pages WHERE endpoint = 'workspace_admin'
),
plain AS (
    SELECT workspace_id, page_id, {utc('fetched_at')} AS fetched_at, http_status, body
    FROM api_pages WHERE endpoint = 'workspace'
),
fallback AS (
    SELECT d.page_id AS denied_page, p.page_id AS plain_page, p.workspace_id, p.fetched_at, p.http_status, p.body
    FROM polls d JOIN plain p ON p.workspace_id = d.workspace_id
     AND p.fetched_at >= d.fetched_at AND p.fetched_at <= d.fetched_at + INTERVAL 60 SECONDS
    WHERE d.http_status = 403
    QUALIFY row_number() OVER (PARTITION BY d.page_id ORDER BY p.fetched_at, p.page_id) = 1
),
used AS (
    SELECT workspace_id, fetched_at, body AS b, CAST(NULL AS VARCHAR) AS Note, page_id FROM polls
    WHERE http_status = 200 AND json_valid(body)
    UNION ALL
    SELECT workspace_id, fetched_at, body, '{LIMITED_NOTE}', plain_page FROM fallback
    WHERE http_status = 200 AND json_valid(body)
)
SELECT fetched_at AS TimeGenerated, workspace_id AS WorkspaceId,
       {_CONFIG_FIELDS_SQL},
       'WorkspaceConfig' AS MetricType, Note
FROM used
"""

_PUBLIC_SQL = "coalesce(lower(PublicInternetAccess) IN ('enabled', 'true'), false)"


def _recent_config_sql(hours: int) -> str:
    return f"""
WITH cfg AS ({WORKSPACE_CONFIG_SQL}),
recent AS (SELECT * FROM cfg WHERE TimeGenerated > {AS_OF} - INTERVAL {hours} HOURS AND TimeGenerated <= {AS_OF})
"""


ACCESS_POINT_STATUS_SQL = _recent_config_sql(24) + """
SELECT TimeGenerated, WorkspaceName, WorkspaceId, OneLakeAccessEnabled, OneLakeAccessPointEnabled,
       PublicInternetAccess, IsOnDedicatedCapacity FROM recent
"""

ACCESS_POINT_WORKSPACES_SQL = _recent_config_sql(7 * 24) + """
SELECT WorkspaceName, WorkspaceId, PublicInternetAccess, max(TimeGenerated) AS LastSeen,
       count(DISTINCT CapacityId) AS CapacityCount
FROM recent WHERE OneLakeAccessPointEnabled GROUP BY WorkspaceName, WorkspaceId, PublicInternetAccess
"""

EXPOSURE_COUNTS_SQL = _recent_config_sql(24) + f"""
SELECT WorkspaceName, PublicInternetAccess, count(*) AS Rows FROM recent
WHERE {_PUBLIC_SQL} OR coalesce(OneLakeAccessEnabled, false) GROUP BY WorkspaceName, PublicInternetAccess
"""

ALERT_ACCESS_POINT_ENABLED_SQL = _recent_config_sql(1) + f""",
baseline AS (
    SELECT DISTINCT WorkspaceId FROM cfg
    WHERE TimeGenerated > {AS_OF} - INTERVAL 7 DAYS AND TimeGenerated < {AS_OF} - INTERVAL 1 DAY
      AND OneLakeAccessPointEnabled = false
)
SELECT TimeGenerated, WorkspaceName, WorkspaceId, OneLakeAccessEnabled, OneLakeAccessPointEnabled, PublicInternetAccess,
       'High' AS AlertSeverity, 'OAP was enabled on a workspace that previously had it disabled' AS AlertDescription
FROM recent WHERE OneLakeAccessPointEnabled = true AND WorkspaceId IN (SELECT WorkspaceId FROM baseline)
"""

ALERT_PUBLIC_ACCESS_SQL = _recent_config_sql(1) + f"""
SELECT TimeGenerated, WorkspaceName, WorkspaceId, PublicInternetAccess, OneLakeAccessPointEnabled, SensitivityLabel,
       'Medium' AS AlertSeverity,
       'Workspace has both Public Internet Access and OneLake Access enabled' AS AlertDescription
FROM recent WHERE {_PUBLIC_SQL} AND OneLakeAccessEnabled = true
"""

ALERT_MISSING_LABEL_SQL = _recent_config_sql(24) + f"""
SELECT TimeGenerated, WorkspaceName, WorkspaceId, OneLakeAccessEnabled, PublicInternetAccess,
       'Low' AS AlertSeverity,
       'Workspace with data access features enabled but no sensitivity label' AS AlertDescription
FROM recent
WHERE (SensitivityLabel IS NULL OR SensitivityLabel IN ('', 'N/A')) AND (OneLakeAccessEnabled = true OR {_PUBLIC_SQL})
"""

_TRACKED_SQL = ", ".join(_TRACKED)


_BUSIEST_SQL = """(SELECT workspace_id FROM api_pages WHERE endpoint = 'workspace_admin'
     GROUP BY workspace_id ORDER BY count(*) DESC, workspace_id LIMIT 1)"""


def config_history_sql(workspace_sql: str = _BUSIEST_SQL) -> str:
    """Reference statement of :func:`config_history` for one workspace (SQL text giving its id)."""
    changed = " OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in _TRACKED)
    cfg = WORKSPACE_CONFIG_SQL.replace("SELECT fetched_at AS TimeGenerated,", "SELECT page_id, fetched_at AS TimeGenerated,")
    return f"""
WITH cfg AS ({cfg})
SELECT TimeGenerated, {_TRACKED_SQL}, (lag(1) OVER w IS NULL OR {changed}) AS Changed
FROM cfg WHERE WorkspaceId = {workspace_sql}
WINDOW w AS (ORDER BY TimeGenerated, page_id)
"""


CONFIG_HISTORY_SQL = config_history_sql()
