"""Built-in column expressions used by every table job: time parsing,
Python-style fallbacks over JSON fields, and small text checks."""

from opslens.functions.timefmt import (
    as_timestamp,
    duration_ms,
    parse_iso,
    strip_ws,
    to_datetime,
    to_iso,
)
from opslens.functions.values import (
    array_len,
    clean_column_name,
    is_guid,
    is_public,
    nonblank,
    nonzero,
    strict_double,
    strict_int,
    truncate_text,
    vget,
    vkind,
    vnull,
    vpresent,
    vraw,
    vsize,
)

__all__ = [
    "array_len",
    "as_timestamp",
    "clean_column_name",
    "duration_ms",
    "is_guid",
    "is_public",
    "nonblank",
    "nonzero",
    "parse_iso",
    "strict_double",
    "strict_int",
    "strip_ws",
    "to_datetime",
    "to_iso",
    "truncate_text",
    "vget",
    "vkind",
    "vnull",
    "vpresent",
    "vraw",
    "vsize",
]
