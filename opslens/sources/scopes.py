"""Collection scopes: which workspaces to collect, and the audit request
windows per workspace.

The audit API serves one UTC day per request, so the lookback is cut at
every UTC midnight inside it. The cut is ``explode(sequence(day0, dayN))``
clipped with ``greatest``/``least``: one row per workspace and day, computed
on the executors, never enumerated on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.functions.reference_sql import AS_OF
from opslens.functions.timefmt import as_timestamp
from opslens.functions.values import vget
from opslens.sources.catalog import capacity_directory, workspace_directory
from opslens.sources.pages import listing_records

MAX_AUDIT_DAYS = 28


def resolve_scopes(pages: DataFrame, *, workspaces: Sequence[str] = ()) -> DataFrame:
    """The workspaces to collect: the given ids (exact match) or every visible one,
    with capacity SKU, state and region."""
    ws = workspace_directory(pages)
    if workspaces:
        ws = ws.filter(F.col("WorkspaceId").isin(list(workspaces)))
    caps = capacity_directory(pages).select(
        "CapacityId", F.col("CapacitySku"), F.col("State").alias("CapacityState"), F.col("Region").alias("CapacityRegion")
    )
    out = ws.join(caps, on="CapacityId", how="left")
    return out.select("WorkspaceId", "WorkspaceName", "WorkspaceType", "CapacityId", "CapacitySku",
                      "CapacityState", "CapacityRegion")


def audit_request_windows(pages: DataFrame, *, as_of, lookback_hours: float = 24) -> DataFrame:
    """Per workspace: the lookback ``[as_of - h, as_of)`` cut at UTC midnights.

    Pieces are non-empty, disjoint, cover the interval and each lies in one
    UTC day. A lookback longer than 28 days is clipped to 28 days.
    """
    if not 1 <= lookback_hours <= 720:
        raise ValueError("lookback_hours must be between 1 and 720")
    hours = min(float(lookback_hours), MAX_AUDIT_DAYS * 24.0)
    hi = as_timestamp(as_of)
    lo = hi - F.make_dt_interval(secs=F.lit(hours * 3600.0))
    ws = listing_records(pages, "workspaces").select(vget("v", "id").alias("WorkspaceId")).filter(
        F.col("WorkspaceId").isNotNull()
    ).distinct()
    day0 = F.to_date(lo)
    day_n = F.to_date(hi - F.make_dt_interval(secs=F.lit(0.000001)))
    days = ws.select("WorkspaceId", F.explode(F.sequence(day0, day_n)).alias("Day"))
    start = F.greatest(F.to_timestamp(F.col("Day")), lo)
    end = F.least(F.to_timestamp(F.date_add(F.col("Day"), 1)), hi)
    return days.select("WorkspaceId", start.alias("WindowStart"), end.alias("WindowEnd"), "Day").filter(
        F.col("WindowStart") < F.col("WindowEnd")
    )


# ----------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the landed tables.

def _latest_elements_sql(endpoint: str) -> str:
    return f"""
    SELECT e.rec, p.fetched_at FROM api_pages p,
           unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = '{endpoint}' AND p.http_status = 200 AND json_valid(p.body)
      AND json_extract_string(e.rec, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(e.rec, '$.id')
                               ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
    """


RESOLVE_SCOPES_SQL = f"""
WITH ws AS ({_latest_elements_sql('workspaces')}), caps AS ({_latest_elements_sql('capacities')})
SELECT json_extract_string(ws.rec, '$.id') AS WorkspaceId, json_extract_string(ws.rec, '$.displayName') AS WorkspaceName,
       json_extract_string(ws.rec, '$.type') AS WorkspaceType, json_extract_string(ws.rec, '$.capacityId') AS CapacityId,
       json_extract_string(caps.rec, '$.sku') AS CapacitySku, json_extract_string(caps.rec, '$.state') AS CapacityState,
       json_extract_string(caps.rec, '$.region') AS CapacityRegion
FROM ws LEFT JOIN caps ON json_extract_string(caps.rec, '$.id') = json_extract_string(ws.rec, '$.capacityId')
"""

AUDIT_REQUEST_WINDOWS_SQL = f"""
WITH ws AS (SELECT DISTINCT json_extract_string(rec, '$.id') AS WorkspaceId FROM ({_latest_elements_sql('workspaces')})),
days AS (
    SELECT WorkspaceId, CAST(d AS DATE) AS Day
    FROM ws, generate_series(CAST({AS_OF} - INTERVAL 24 HOURS AS DATE),
                             CAST({AS_OF} - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY) AS t(d)
)
SELECT WorkspaceId, greatest(CAST(Day AS TIMESTAMP), {AS_OF} - INTERVAL 24 HOURS) AS WindowStart,
       least(CAST(Day AS TIMESTAMP) + INTERVAL 1 DAY, {AS_OF}) AS WindowEnd, Day
FROM days
WHERE greatest(CAST(Day AS TIMESTAMP), {AS_OF} - INTERVAL 24 HOURS) < least(CAST(Day AS TIMESTAMP) + INTERVAL 1 DAY, {AS_OF})
"""
