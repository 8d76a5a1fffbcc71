"""DuckDB expressions shared by the reference SQL kept beside some queries.

The reference SQL states a query's result independently of the Spark code,
over the same landed tables registered as views under their names. These
helpers write the ISO-8601 reading rule once, as DuckDB text.
"""

from __future__ import annotations

_BLANKS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_SHAPE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?"
_ZONED = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})"


def iso_sql(expr: str, *, require_zone: bool = False) -> str:
    """DuckDB text reading ``expr`` as ISO-8601 into a UTC TIMESTAMP, NULL when not one."""
    s = f"trim(CAST({expr} AS VARCHAR), {_BLANKS})"
    shape = _ZONED if require_zone else _SHAPE
    base = f"try_strptime(substr({s}, 1, 19), '%Y-%m-%dT%H:%M:%S')"
    frac = f"regexp_extract({s}, '^.{{19}}\\.(\\d+)', 1)"
    micros = f"(CASE WHEN {frac} = '' THEN 0 ELSE CAST(rpad(substr({frac}, 1, 6), 6, '0') AS BIGINT) END)"
    sign = f"regexp_extract({s}, '([+-])\\d{{2}}:\\d{{2}}$', 1)"
    off_h = f"regexp_extract({s}, '[+-](\\d{{2}}):\\d{{2}}$', 1)"
    off_m = f"regexp_extract({s}, '[+-]\\d{{2}}:(\\d{{2}})$', 1)"
    offset = (
        f"(CASE WHEN {sign} = '' THEN 0 ELSE (CASE WHEN {sign} = '-' THEN -1 ELSE 1 END) * "
        f"(CAST({off_h} AS INTEGER) * 60 + CAST({off_m} AS INTEGER)) END)"
    )
    return (
        f"(CASE WHEN regexp_full_match({s}, '{shape}') THEN "
        f"{base} + to_microseconds({micros}) - to_minutes({offset}) END)"
    )


def utc(expr: str) -> str:
    """A stored instant (TIMESTAMPTZ) as a naive UTC TIMESTAMP."""
    return f"timezone('UTC', {expr})"


AS_OF = "TIMESTAMP '2026-10-31 00:00:00'"
