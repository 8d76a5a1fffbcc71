"""Data-quality jobs over whole tables: required keys, identifier shape,
name truncation, safe column names for tag keys, and conforming mapped
records to their declared tables.

All checks are built-in expressions evaluated per row; the only shuffles are
the ``distinct`` of checked values and a ranking window over colliding
column names (one small group per cleaned name).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.values import clean_column_name, is_guid, truncate_text, vget
from opslens.schemas import declared_columns
from opslens.sources.catalog import latest_by
from opslens.sources.pages import listing_records, pages_of

DEFAULT_REQUIRED = ("id", "itemId", "status", "startTimeUtc", "endTimeUtc", "jobType")


def _envelope(endpoint: str) -> str:
    return "activityEventEntities" if endpoint == "activity_events" else "value"


def check_required_fields(pages: DataFrame, *, endpoint: str = "job_instances",
                          required: Sequence[str] = DEFAULT_REQUIRED) -> DataFrame:
    """One row per record: which required top-level keys it lacks.

    A key present with JSON null is not missing. A page whose body is not a
    JSON object gives one row with every key missing.
    """
    keys = sorted(dict.fromkeys(required))
    env = _envelope(endpoint)
    p = pages_of(pages, endpoint).select("page_id", "body").withColumn("_b", F.try_parse_json("body"))
    is_obj = F.coalesce(F.schema_of_variant("_b").startswith("OBJECT"), F.lit(False))
    recs = p.filter(is_obj).select(
        "page_id", F.posexplode(F.try_variant_get("_b", f"$.{env}", "array<variant>")).alias("Position", "v")
    )

    def present(k):
        return F.try_variant_get(F.col("v"), f"$['{k}']", "variant").isNotNull()

    missing = F.filter(F.array(*[F.when(~present(k), F.lit(k)) for k in keys]), lambda x: x.isNotNull())
    good = recs.select(
        "page_id",
        F.col("Position").cast("int").alias("Position"),
        F.coalesce(vget("v", "id"), vget("v", "Id")).alias("RecordId"),
        missing.alias("Missing"),
    ).withColumn("Valid", F.size("Missing") == 0)
    bad = p.filter(~is_obj).select(
        "page_id",
        F.lit(None).cast("int").alias("Position"),
        F.lit(None).cast("string").alias("RecordId"),
        F.array(*[F.lit(k) for k in keys]).alias("Missing"),
        F.lit(False).alias("Valid"),
    )
    return good.unionByName(bad)


def split_required(pages: DataFrame, *, endpoint: str = "job_instances",
                   required: Sequence[str] = DEFAULT_REQUIRED) -> tuple[DataFrame, DataFrame]:
    """Records of an endpoint split into valid ones and a quarantine.

    Both keep the page keys, ``Position`` and the record as compact JSON
    (``Record``); the quarantine adds ``Missing``. A page whose body is not
    a JSON object goes to the quarantine whole, as one row without a
    position and with its body as the record.
    """
    env = _envelope(endpoint)
    checks = check_required_fields(pages, endpoint=endpoint, required=required)
    recs = listing_records(pages, endpoint, envelope=env, keys=["page_id", "fetched_at"]).select(
        "page_id", "fetched_at", "Position", F.to_json("v").alias("Record")
    )
    joined = checks.join(recs, ["page_id", "Position"], "left")
    bodies = pages_of(pages, endpoint).select("page_id", F.col("body").alias("_body"), F.col("fetched_at").alias("_f"))
    joined = joined.join(bodies, "page_id", "left").select(
        "page_id", F.coalesce("fetched_at", "_f").alias("fetched_at"), "Position", "RecordId",
        F.coalesce("Record", "_body").alias("Record"), "Missing", "Valid",
    )
    valid = joined.filter("Valid").drop("Missing", "Valid")
    quarantine = joined.filter(~F.col("Valid")).drop("Valid")
    return valid, quarantine


def check_identifiers(pages: DataFrame) -> DataFrame:
    """Every distinct workspace id seen (page keys and audit events), with its GUID check."""
    from_pages = pages.select(F.col("workspace_id").alias("Value"))
    events = listing_records(pages, "activity_events", envelope="activityEventEntities")
    from_events = events.select(vget("v", "WorkspaceId").alias("Value"))
    values = from_pages.unionByName(from_events).filter(F.col("Value").isNotNull()).distinct()
    return values.select("Value", is_guid("Value").alias("Valid"), (~F.col("Value").rlike(r"\p{Lu}")).alias("LowerCase"))


def truncate_item_names(pages: DataFrame, *, n: int = 1000) -> DataFrame:
    """Item names cut to ``n`` code points with an ellipsis, one row per (workspace, item)."""
    r = listing_records(pages, "items").select(
        "workspace_id", vget("v", "id").alias("ItemId"), vget("v", "displayName").alias("Name"),
        "fetched_at", "page_id", "Position",
    )
    r = latest_by(r.filter(F.col("ItemId").isNotNull()), ["workspace_id", "ItemId"], order=("fetched_at", "page_id", "Position"))
    return r.select(F.col("workspace_id").alias("WorkspaceId"), "ItemId", "Name", truncate_text("Name", n).alias("Truncated"))


def sanitize_columns(pages: DataFrame) -> DataFrame:
    """Safe column names for every Spark application tag key; collisions get _2, _3, ..."""
    r = listing_records(pages, "spark_applications", raw=("tags",))
    tags = F.col("raw.tags")
    keys = r.select(F.explode(F.json_object_keys(tags)).alias("Key")).distinct()
    cleaned = keys.withColumn("_clean", clean_column_name("Key"))
    w = Window.partitionBy("_clean").orderBy("Key")
    rank = F.row_number().over(w)
    return cleaned.select(
        "Key",
        F.when(rank == 1, F.col("_clean")).otherwise(F.concat(F.col("_clean"), F.lit("_"), rank.cast("string"))).alias("Column"),
    )


def conform(df: DataFrame, table: str) -> tuple[DataFrame, list[str]]:
    """Cast ``df`` to a declared table: declared columns in order, missing ones NULL.

    Returns the conformed DataFrame and the names of extra columns that the
    declaration does not have.
    """
    declared = declared_columns(table)
    have = set(df.columns)
    cols = [
        (F.col(name).try_cast(t) if name in have else F.lit(None).cast(t)).alias(name) for name, t in declared
    ]
    extra = [c for c in df.columns if c not in {n for n, _ in declared}]
    return df.select(*cols), extra


def conformed_records(mapped: dict[str, DataFrame]) -> DataFrame:
    """Every record of every table in its declared form: ``Table``, ``TimeGenerated``, ``Record`` and ``ExtraColumns``.

    ``Record`` is the JSON that the destination takes, with the declared
    columns in order and NULLs kept. ``ExtraColumns`` names the columns that
    the declaration does not have, which are left out.
    """
    out = None
    for table, df in mapped.items():
        records, extra = conform(df, table)
        part = records.select(
            F.lit(table).alias("Table"), "TimeGenerated",
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("Record"),
            F.array(*[F.lit(c) for c in extra]).cast("array<string>").alias("ExtraColumns"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def conform_report(mapped: dict[str, DataFrame]) -> DataFrame:
    """Per declared table and column: present, missing or extra, with row and failed-cast counts.

    ``mapped`` maps a declared table name to the DataFrame a job produced for
    it. A failed cast is a non-NULL source value that becomes NULL.
    """
    parts = []
    for table, df in mapped.items():
        declared = declared_columns(table)
        have = set(df.columns)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for name, t in declared:
            if name in have:
                aggs.append(F.count_if(F.col(name).isNotNull() & F.col(name).try_cast(t).isNull()).alias(f"_fail_{name}"))
        stats = df.agg(*aggs)
        rows = []
        for name, t in declared:
            status = "present" if name in have else "missing"
            fail = F.col(f"_fail_{name}") if name in have else F.lit(0)
            rows.append(F.struct(F.lit(name).alias("Column"), F.lit(t).alias("DeclaredType"),
                                 F.lit(status).alias("Status"), fail.cast("long").alias("CastFailures")))
        for name in df.columns:
            if name not in {n for n, _ in declared}:
                rows.append(F.struct(F.lit(name).alias("Column"), F.lit(None).cast("string").alias("DeclaredType"),
                                     F.lit("extra").alias("Status"), F.lit(0).cast("long").alias("CastFailures")))
        parts.append(stats.select(F.lit(table).alias("Table"), F.col("_rows").alias("Rows"), F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("Table", "Column", "DeclaredType", "Status", "Rows", "CastFailures")


# ----------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the landed tables.

CHECK_IDENTIFIERS_SQL = """
WITH v AS (
    SELECT workspace_id AS Value FROM api_pages
    UNION
    SELECT json_extract_string(e.rec, '$.WorkspaceId') FROM api_pages p,
           unnest(CAST(json_extract(p.body, '$.activityEventEntities') AS JSON[])) AS e(rec)
    WHERE p.endpoint = 'activity_events' AND p.http_status = 200 AND json_valid(p.body)
      AND json_type(p.body, '$.activityEventEntities') = 'ARRAY'
)
SELECT Value,
       regexp_full_match(Value, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') AS Valid,
       Value = lower(Value) AS LowerCase
FROM v WHERE Value IS NOT NULL
"""

CHECK_REQUIRED_FIELDS_SQL = """
WITH p AS (SELECT page_id, body FROM api_pages WHERE endpoint = 'job_instances' AND http_status = 200),
good AS (
    SELECT p.page_id, CAST(e.pos - 1 AS INTEGER) AS Position, e.rec FROM p,
           unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE json_valid(p.body) AND json_type(p.body) = 'OBJECT' AND json_type(p.body, '$.value') = 'ARRAY'
),
checked AS (
    SELECT page_id, Position, coalesce(json_extract_string(rec, '$.id'), json_extract_string(rec, '$.Id')) AS RecordId,
           list_filter(['endTimeUtc', 'id', 'itemId', 'jobType', 'startTimeUtc', 'status'],
                       lambda k: NOT json_exists(rec, '$.' || k)) AS Missing
    FROM good
)
SELECT page_id, Position, RecordId, Missing, len(Missing) = 0 AS Valid FROM checked
UNION ALL
SELECT page_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR),
       ['endTimeUtc', 'id', 'itemId', 'jobType', 'startTimeUtc', 'status'], false
FROM p WHERE NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false)
"""

TRUNCATE_TEXT_SQL = """
WITH r AS (
    SELECT p.workspace_id AS WorkspaceId, json_extract_string(e.rec, '$.id') AS ItemId,
           json_extract_string(e.rec, '$.displayName') AS Name
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'items' AND p.http_status = 200 AND json_valid(p.body)
      AND json_extract_string(e.rec, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.workspace_id, json_extract_string(e.rec, '$.id')
                               ORDER BY p.fetched_at DESC, p.page_id DESC, e.pos DESC) = 1
)
SELECT WorkspaceId, ItemId, Name,
       CASE WHEN length(Name) > 1000 THEN substr(Name, 1, 997) || '...' ELSE Name END AS Truncated
FROM r
"""

SANITIZE_COLUMNS_SQL = """
WITH keys AS (
    SELECT DISTINCT unnest(json_keys(json_extract(e.rec, '$.tags'))) AS Key
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) AS e(rec)
    WHERE p.endpoint = 'spark_applications' AND p.http_status = 200 AND json_valid(p.body)
      AND json_type(e.rec, '$.tags') = 'OBJECT'
),
c AS (
    SELECT Key, CASE WHEN Key = '' THEN 'Unknown'
                     WHEN regexp_matches(regexp_replace(Key, '[^A-Za-z0-9_]', '_', 'g'), '^[A-Za-z]')
                          THEN regexp_replace(Key, '[^A-Za-z0-9_]', '_', 'g')
                     ELSE 'Col_' || regexp_replace(Key, '[^A-Za-z0-9_]', '_', 'g') END AS clean
    FROM keys
)
SELECT Key, CASE WHEN rn = 1 THEN clean ELSE clean || '_' || rn END AS "Column"
FROM (SELECT *, row_number() OVER (PARTITION BY clean ORDER BY Key COLLATE "C") AS rn FROM c)
"""
