"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a`` and ``b``, long) with the smallest node it reaches.

    Gives ``node`` and ``component``. Each pass links every node's larger
    neighbours, then its smaller ones, to the smallest; the number of passes
    grows with the logarithm of the longest path. Passes are stored, so a lost
    executor repeats at most one.
    """
    stars = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
                    .distinct(), "components")
    state = None
    while True:
        count, digest = stars.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, digest) == state or not count:
            break
        state = count, digest
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        stars = written(smaller.select("col.*").where("a <> b").distinct(), "components")
    roots = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
