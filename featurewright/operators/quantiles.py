"""Exact quantiles without holding a whole column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here equal values are counted first, so a frequent value
is one row; the counts are range-partitioned by group and value, and the
totals of the partitions tell which of them hold the wanted ranks.  Only those
partitions are numbered.  The Spark driver sees one row for each partition and
group, and the values found.

Ranks use linear interpolation between order statistics at position
``p * (n - 1)`` (0-based), like SQL ``percentile_cont``.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright.functions.values import nan_to_null
from featurewright.session import ensure_checkpoint_dir


def _between(low: float, high: float, share: float) -> float:
    return low if share == 0 or low == high else low + share * (high - low)


def exact_quantiles(df: DataFrame, value_col: str, probs: list[float], group_cols: list[str] | None = None,
                    num_partitions: int | None = None) -> dict[tuple, dict[float, float]]:
    """Exact ``percentile_cont`` values per group: ``{group_key: {p: value}}``.

    NULL and NaN values are ignored; a group without values is absent.  The
    number of groups should be small (columns or feature names), since each
    group's result returns to the Spark driver.
    """
    spark, keys = df.sparkSession, list(group_cols or [])
    ensure_checkpoint_dir(spark)
    counts = (df.select(*keys, nan_to_null(value_col).cast("double").alias("_value")).where("_value IS NOT NULL")
              .groupBy(*keys, "_value").agg(F.count(F.lit(1)).alias("_n")))
    order = [*keys, "_value"]
    ranged = counts.repartitionByRange(num_partitions, *order) if num_partitions else counts.repartitionByRange(*order)
    placed = ranged.withColumn("_part", F.spark_partition_id()).checkpoint()

    sizes: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
    for *group, part, n in placed.groupBy(*keys, "_part").agg(F.sum("_n")).collect():
        sizes[tuple(group)].append((part, n))
    if not sizes:
        return {}
    totals = {group: sum(n for _, n in parts) for group, parts in sizes.items()}
    wanted = []
    for group, parts in sizes.items():
        places = [p * (totals[group] - 1) for p in probs]
        ranks, before = {*map(math.floor, places), *map(math.ceil, places)}, 0
        for part, n in sorted(parts):
            if inside := [rank for rank in ranks if before <= rank < before + n]:
                wanted.append((*group, part, before, inside))
            before += n

    schema = T.StructType([T.StructField(f"_key{i}", df.schema[key].dataType) for i, key in enumerate(keys)])
    schema = schema.add("_in", T.IntegerType()).add("_before", T.LongType()).add("_ranks", T.ArrayType(T.LongType()))
    same = F.col("_part") == F.col("_in")
    for i, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"_key{i}"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_part").orderBy("_value"))
    numbered = placed.join(spark.createDataFrame(wanted, schema), same).withColumn("_upto", upto)
    here = F.filter("_ranks", lambda rank: (rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_n")))
    found: dict[tuple, dict[int, float]] = defaultdict(dict)
    for *group, value, rank in numbered.select(*keys, "_value", F.explode(here)).collect():
        found[tuple(group)][rank] = value

    out = {}
    for group, values in found.items():
        places = {p: p * (totals[group] - 1) for p in probs}
        out[group] = {p: _between(values[math.floor(at)], values[math.ceil(at)], at - math.floor(at)) for p, at in places.items()}
    return out


def exact_column_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column's non-NULL values (None for an empty column)."""
    if not cols:
        return {}
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value"))
                                            for c in cols])).alias("kv")).select("kv.name", "kv.value")
    res = exact_quantiles(stacked, "value", [0.5], ["name"])
    return {c: res.get((c,), {}).get(0.5) for c in cols}


def exact_quantile(df: DataFrame, value_col: str, probs: list[float]) -> list[float | None]:
    """Exact quantiles of one column over the whole frame."""
    res = exact_quantiles(df, value_col, probs).get((), {})
    return [res.get(p) for p in probs]
