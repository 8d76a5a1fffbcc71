"""Bronze API pages: one row per page of a REST response, as collectors land them.

A page row is ``(page_id, request_id, endpoint, workspace_id, item_id,
parent_id, page_no, fetched_at, http_status, body)``. This module turns pages
into records (the ``scan_pages`` step): listing envelopes (``value`` or
``activityEventEntities``) are exploded with their position kept, bare array
bodies are exploded, and bare object bodies are one record each.

Every record carries ``v``, a ``VARIANT`` parsed once, from which all fields
are read; fields exported verbatim can also be cut out as JSON text. Filters on ``endpoint``, ``http_status`` and ``fetched_at``
are plain column predicates, so they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.functions.timefmt import as_timestamp

PAGE_KEYS = [
    "page_id",
    "request_id",
    "endpoint",
    "workspace_id",
    "item_id",
    "parent_id",
    "page_no",
    "fetched_at",
    "http_status",
]

LISTING_ENVELOPES = ("value", "activityEventEntities")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def pages_of(
    pages: DataFrame,
    endpoint: str | Iterable[str],
    *,
    ok_only: bool = True,
    as_of=None,
) -> DataFrame:
    """Pages of one endpoint (or several), optionally only 200s fetched by ``as_of``."""
    if isinstance(endpoint, str):
        cond = F.col("endpoint") == endpoint
    else:
        cond = F.col("endpoint").isin(list(endpoint))
    if ok_only:
        cond = cond & (F.col("http_status") == 200)
    if as_of is not None:
        cond = cond & (F.col("fetched_at") <= as_of_lit(as_of))
    return pages.filter(cond)


def as_of_lit(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else as_timestamp(as_of)


def listing_records(
    pages: DataFrame,
    endpoint: str,
    *,
    envelope: str = "value",
    as_of=None,
    keys: list[str] | None = None,
    raw: Sequence[str] = (),
) -> DataFrame:
    """Records of the listing pages of an endpoint, one row per envelope element.

    Adds ``Position`` (0-based int within the page) and ``v`` (the element as a
    variant). The body is parsed once and the elements come out of the
    generator already parsed, so predicates that Catalyst pushes down onto
    the generator output only repeat cheap variant lookups, never a parse.
    Fields named in ``raw`` are also cut out as text, in a struct column
    ``raw``: strings as they are, objects and arrays as compact JSON with
    their key order kept (for fields exported verbatim). Only those fields
    are materialised, not whole elements. Pages whose body is not a JSON
    object with that envelope give no records.
    """
    keys = keys or PAGE_KEYS
    p = pages_of(pages, endpoint, as_of=as_of)
    elements = F.try_variant_get(F.try_parse_json(F.col("body")), f"$.{envelope}", "array<variant>")
    if raw:
        fields = ",".join(f"`{f}`:string" for f in raw)
        texts = F.from_json(F.col("body"), f"struct<{envelope}:array<struct<{fields}>>>")[envelope]
        zipped = F.arrays_zip(elements.alias("v"), texts.alias("raw"))
        out = p.select(*keys, F.posexplode(zipped).alias("Position", "_z")).select(
            *keys, "Position", F.col("_z")["v"].alias("v"), F.col("_z")["raw"].alias("raw")
        )
    else:
        out = p.select(*keys, F.posexplode(elements).alias("Position", "v"))
    return out


def array_records(pages: DataFrame, endpoint: str, *, as_of=None, keys: list[str] | None = None) -> DataFrame:
    """Elements of bare JSON array bodies; a body that is not an array gives no rows."""
    keys = keys or PAGE_KEYS
    p = pages_of(pages, endpoint, as_of=as_of)
    arr = F.try_variant_get(F.try_parse_json(F.col("body")), "$", "array<variant>")
    return p.select(*keys, F.posexplode(arr).alias("Position", "v"))


def object_records(pages: DataFrame, endpoint: str, *, as_of=None, ok_only: bool = True,
                   keys: list[str] | None = None) -> DataFrame:
    """One record per page whose body is a JSON object (``v`` NULL otherwise).

    Keeps ``body`` as ``rec`` so raw sub-objects can be cut out with their key
    order intact.
    """
    keys = keys or PAGE_KEYS
    p = pages_of(pages, endpoint, as_of=as_of, ok_only=ok_only)
    v = F.try_parse_json(F.col("body"))
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    return p.select(*keys, F.col("body").alias("rec"), F.when(is_obj, v).alias("v"))


def raw_json(rec: Column | str, path: str) -> Column:
    """A field of a record's JSON text: strings as they are, objects and arrays
    as compact JSON with their key order kept, JSON null as NULL."""
    c = F.col(rec) if isinstance(rec, str) else rec
    return F.get_json_object(c, path if path.startswith("$") else "$." + path)


def split_readable(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pages into readable ones (200 with a JSON body) and a quarantine.

    The quarantine keeps the page keys and the body, plus ``Reason``
    (``http_<status>`` or ``unreadable_body``), so failed calls can be
    retried or audited.
    """
    parsed = F.try_parse_json(F.col("body"))
    ok = (F.col("http_status") == 200) & parsed.isNotNull()
    good = pages.filter(ok)
    reason = F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string"))).otherwise(
        F.lit("unreadable_body")
    )
    bad = pages.filter(~ok | ok.isNull()).withColumn("Reason", reason)
    return good, bad
