"""Column helpers for semi-structured API records.

Records are held as a Spark ``VARIANT`` parsed once per record. Variant paths
are case-sensitive, so ``status`` and ``Status`` stay distinct, and they tell
an absent key (SQL NULL) from an explicit JSON ``null`` (a variant null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def vget(v: Column | str, path: str, type_: str = "string") -> Column:
    """Typed value at a JSON path of a variant; NULL when absent, null or not castable."""
    return F.try_variant_get(_c(v), _path(path), type_)


def vraw(v: Column | str, path: str) -> Column:
    """The variant at a path (SQL NULL when absent, variant null when JSON null)."""
    return F.try_variant_get(_c(v), _path(path), "variant")


def vpresent(v: Column | str, path: str) -> Column:
    """True when the key exists, whatever its value (JSON null included)."""
    return vraw(v, path).isNotNull()


def vnull(v: Column | str, path: str) -> Column:
    """True when the key exists and holds JSON null."""
    return F.coalesce(F.is_variant_null(vraw(v, path)), F.lit(False))


def vkind(v: Column | str, path: str = "$") -> Column:
    """Coarse JSON type at a path: object, array, string, boolean, number, null, or NULL if absent."""
    t = F.schema_of_variant(vraw(v, path))
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def array_len(col: Column | str) -> Column:
    """Number of elements of an array, NULL for a NULL array whatever the session's ANSI setting."""
    c = _c(col)
    return F.when(c.isNotNull(), F.size(c))


def vsize(v: Column | str, path: str) -> Column:
    """Number of elements of an array at a path; NULL when absent or not an array."""
    return array_len(F.try_variant_get(_c(v), _path(path), "array<variant>"))


def _path(path: str) -> str:
    return path if path.startswith("$") else "$." + path


def nonblank(col: Column | str) -> Column:
    """The string itself, or NULL when it is NULL or empty."""
    c = _c(col)
    return F.when(c != "", c)


def nonzero(col: Column | str) -> Column:
    """The number itself, or NULL when it is NULL or zero."""
    c = _c(col)
    return F.when(c != 0, c)


def truncate_text(col: Column | str, n: int = 1000) -> Column:
    """Text longer than n code points becomes its first n-3 plus '...'."""
    c = _c(col)
    return F.when(F.char_length(c) > n, F.concat(F.substring(c, 1, n - 3), F.lit("..."))).otherwise(c)


GUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"


def is_guid(col: Column | str) -> Column:
    """True for an 8-4-4-4-12 hexadecimal identifier and nothing around it."""
    return F.coalesce(_c(col).rlike(GUID_PATTERN), F.lit(False))


def clean_column_name(col: Column | str) -> Column:
    """Safe column name: non ``[A-Za-z0-9_]`` code points become ``_``,
    a non-letter start gets ``Col_``, and the empty name becomes ``Unknown``."""
    c = _c(col)
    replaced = F.regexp_replace(c, r"[^A-Za-z0-9_]", "_")
    return (
        F.when(c == "", F.lit("Unknown"))
        .when(replaced.rlike("^[A-Za-z]"), replaced)
        .otherwise(F.concat(F.lit("Col_"), replaced))
    )


def is_public(col: Column | str) -> Column:
    """Public internet access flag stored as text: on when 'enabled' or 'true' in any case."""
    return F.coalesce(F.lower(_c(col)).isin("enabled", "true"), F.lit(False))


def strict_int(col: Column | str, type_: str = "int") -> Column:
    """Integer text (optional sign, digits only) cast to an integer type, else NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^[+-]?\d+\z"), c.try_cast(type_))


def strict_double(col: Column | str) -> Column:
    """Decimal or exponent number text cast to double; NaN, infinities, blanks give NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), c.try_cast("double"))
