"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.llm.tables import RunFolder


def components(links: DataFrame, run: RunFolder, name: str) -> DataFrame:
    """Label the ends of ``links`` (``a, b``) with the smallest id that they reach: ``id, component``.

    Each step hangs a node's neighbours on the smallest of them, first the
    larger neighbours, then the others.  Steps end when the links form stars.
    """
    edges = run.keep(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{name}_0")
    step, before = 0, None
    while True:
        size = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if size == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        before, step = size, step + 1
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = run.keep(small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.toDF("u", "v"))
                         .where("u != v").distinct(), f"{name}_{step}")
