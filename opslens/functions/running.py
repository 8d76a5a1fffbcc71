"""Running totals per key that no task has to compute for a whole key.

A window over all rows of a key puts them in one task. Here rows are summed in
blocks of neighbouring rows, and the total of the earlier blocks is added to each,
so only the short list of a key's blocks meets in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], *, block: Column) -> DataFrame:
    """Replace each of ``values`` by its total over the key's rows up to this one in ``order``.

    ``block`` cuts the order into stretches: it must never fall along ``order``.
    Rows that are equal in ``order`` get totals in any order. Rows with a NULL key
    belong together.
    """
    # As a struct, keys with NULLs are equal too, also in the join.
    cut = rows.withColumns({"_key": F.struct(*keys), "_block": block})
    inside = Window.partitionBy("_key", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut.groupBy("_key", "_block").agg(*[F.sum(v).alias(v) for v in values]).select(
        "_key", "_block", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    summed = cut.withColumns({v: F.sum(v).over(inside) for v in values}).join(blocks, ["_key", "_block"])
    return summed.select(*[(F.col(c) + F.col(f"_before_{c}")).alias(c) if c in values else c for c in rows.columns])
