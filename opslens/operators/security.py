"""Cross-source security correlation: an admin creates a notebook in a
workspace with the OneLake access point on, and within four hours that
workspace's Spark logs show an external call.

The time condition ``0 < call - creation < 4 h`` is an interval join. It is
planned as an equi-join on (workspace, 10-minute bucket): a call falls in one
bucket, and a creation, of which there are few, is offered to every bucket that
holds calls less than 4 hours after it, so a noisy workspace spreads over many
keys. The exact bounds are then applied. Only logs that mention an external
endpoint are split into lines, and admins and access-point workspaces are small
``left_semi`` sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.functions.reference_sql import AS_OF
from opslens.operators.audit import INGEST_USER_ACTIVITY_WIDE_SQL, ingest_user_activity_wide
from opslens.operators.runs import in_window
from opslens.operators.sessions import STRUCTURED_LOGS_SQL, structured_logs
from opslens.operators.workspace import PERMISSIONS_SQL, WORKSPACE_CONFIG_SQL, permissions, recent_config

EGRESS_MARKERS = ("googleapis.com", "outbound")
GAP_HOURS = 4
BUCKET_SECONDS = 600
ALERT_DESCRIPTION = "Admin created notebook in OAP-enabled workspace with external API call"


def _within(df: DataFrame, as_of, days: float) -> DataFrame:
    return df.filter(in_window(F.col("TimeGenerated"), as_of, minutes=days * 24 * 60, lower_inclusive=False))


def access_point_workspaces_seen(config: DataFrame, *, as_of, days: float = 7) -> DataFrame:
    c = _within(config, as_of, days).filter(F.col("OneLakeAccessPointEnabled") == F.lit(True))
    return c.select("WorkspaceId", "WorkspaceName").distinct()


def admin_names(perms: DataFrame, *, as_of, days: float = 7) -> DataFrame:
    p = _within(perms, as_of, days).filter((F.col("Role") == "Admin") & F.col("PrincipalName").isNotNull())
    return p.select(F.lower("PrincipalName").alias("_user")).distinct()


def mentions_egress(column: str) -> F.Column:
    text = F.lower(F.col(column))
    cond = F.lit(False)
    for m in EGRESS_MARKERS:
        cond = cond | text.contains(m)
    return cond


def egress_calls(log_lines: DataFrame) -> DataFrame:
    return log_lines.filter(mentions_egress("LogMessage"))


def correlate_egress(creations: DataFrame, calls: DataFrame, oap: DataFrame) -> DataFrame:
    """Pairs of creation and call in the same workspace with 0 < gap < 4 h, one row per workspace name."""
    width = GAP_HOURS * 3600
    cb = F.floor(F.unix_seconds("NotebookCreated") / BUCKET_SECONDS)
    c = creations.select("WorkspaceId", "UserId", "ItemName", "NotebookCreated",
                         F.explode(F.sequence(cb, cb + width // BUCKET_SECONDS)).alias("_bucket"))
    k = calls.select("WorkspaceId", "NetworkCall", "LogMessage",
                     F.floor(F.unix_seconds("NetworkCall") / BUCKET_SECONDS).alias("_bucket"))
    pairs = c.join(k, on=["WorkspaceId", "_bucket"], how="inner")
    gap = F.unix_micros("NetworkCall") - F.unix_micros("NotebookCreated")
    pairs = pairs.filter((gap > 0) & (gap < F.lit(width * 1_000_000)))
    named = pairs.join(oap, on="WorkspaceId", how="inner")
    return named.select(
        "UserId", "WorkspaceName", "NotebookCreated", "NetworkCall", "ItemName", "LogMessage",
        F.lit("High").alias("AlertSeverity"), F.lit(ALERT_DESCRIPTION).alias("AlertDescription"),
    )


def alert_admin_notebook_egress(pages: DataFrame, logs: DataFrame, *, as_of) -> DataFrame:
    """High alert: an admin's notebook creation followed within 4 h by an external call in that workspace."""
    oap = access_point_workspaces_seen(recent_config(pages, as_of, 7 * 24 * 60), as_of=as_of)
    admins = admin_names(permissions(pages), as_of=as_of)
    acts = ingest_user_activity_wide(pages, as_of=as_of, lookback_hours=24, where="ActivityType = 'CreateNotebook'",
                                     columns=["TimeGenerated", "WorkspaceId", "UserId", "ItemName"])
    creations = _within(acts, as_of, 1).withColumn("_user", F.lower("UserId"))
    creations = creations.join(admins, on="_user", how="left_semi").join(
        oap.select("WorkspaceId").distinct(), on="WorkspaceId", how="left_semi"
    ).select("WorkspaceId", "UserId", "ItemName", F.col("TimeGenerated").alias("NotebookCreated"))
    calls = egress_calls(_within(structured_logs(logs.filter(mentions_egress("content")), n=1000), as_of, 1)).select(
        "WorkspaceId", F.col("TimeGenerated").alias("NetworkCall"), "LogMessage"
    )
    return correlate_egress(creations, calls, oap)


# ----------------------------------------------------------- reference SQL
# DuckDB statement of the same result over the landed tables, with the time
# condition written directly as a range join.

def _alert_sql() -> str:
    return f"""
WITH cfg AS ({WORKSPACE_CONFIG_SQL}),
perms AS ({PERMISSIONS_SQL}),
acts AS ({INGEST_USER_ACTIVITY_WIDE_SQL}),
logs AS ({STRUCTURED_LOGS_SQL}),
oap AS (
    SELECT DISTINCT WorkspaceId, WorkspaceName FROM cfg
    WHERE TimeGenerated > {AS_OF} - INTERVAL 7 DAYS AND TimeGenerated <= {AS_OF} AND OneLakeAccessPointEnabled
),
admins AS (
    SELECT DISTINCT lower(PrincipalName) AS u FROM perms
    WHERE TimeGenerated > {AS_OF} - INTERVAL 7 DAYS AND TimeGenerated <= {AS_OF} AND Role = 'Admin'
      AND PrincipalName IS NOT NULL
),
creations AS (
    SELECT WorkspaceId, UserId, ItemName, TimeGenerated AS NotebookCreated FROM acts
    WHERE TimeGenerated > {AS_OF} - INTERVAL 24 HOURS AND TimeGenerated <= {AS_OF} AND ActivityType = 'CreateNotebook'
      AND lower(UserId) IN (SELECT u FROM admins) AND WorkspaceId IN (SELECT WorkspaceId FROM oap)
),
calls AS (
    SELECT WorkspaceId, TimeGenerated AS NetworkCall, LogMessage FROM logs
    WHERE TimeGenerated > {AS_OF} - INTERVAL 24 HOURS AND TimeGenerated <= {AS_OF}
      AND (contains(lower(LogMessage), 'googleapis.com') OR contains(lower(LogMessage), 'outbound'))
)
SELECT c.UserId, o.WorkspaceName, c.NotebookCreated, k.NetworkCall, c.ItemName, k.LogMessage,
       'High' AS AlertSeverity, '{ALERT_DESCRIPTION}' AS AlertDescription
FROM creations c JOIN calls k ON k.WorkspaceId = c.WorkspaceId
 AND k.NetworkCall > c.NotebookCreated AND k.NetworkCall < c.NotebookCreated + INTERVAL 4 HOURS
JOIN oap o ON o.WorkspaceId = c.WorkspaceId
"""


ALERT_ADMIN_NOTEBOOK_EGRESS_SQL = _alert_sql()
