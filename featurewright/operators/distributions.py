"""Daily profiles of feature values, from which any span of days is described and compared.

A profile holds a feature's row and value counts, mean, squared deviations and
a quantile sketch for one day.  Profiles merge, so rows that arrive later for
a past day only add another profile of that day, and no stored value is read
again to describe a month or to compare two of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.values import nan_to_null

#: Size of a sketch; ranks read from it are off by about a quarter of a percent.
SKETCH_SIZE = 2000
#: Distribution functions are compared by this many quantiles, which adds an error of at most ``1 / GRID``.
GRID = 500
PROFILE = "feature_name string, day date, n_rows bigint, n_values bigint, mean double, squares double, sketch binary"


def daily_profiles(log: DataFrame) -> DataFrame:
    """One profile per feature and day of ``feature_ts`` over rows with an entity; NaN is no value."""
    value = nan_to_null("feature_value")
    rows = log.where(F.col("entity_id").isNotNull()).select("feature_name", F.to_date("feature_ts").alias("day"), value.alias("x"))
    return rows.groupBy("feature_name", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("x").alias("n_values"), F.avg("x").alias("mean"),
        (F.var_pop("x") * F.count("x")).alias("squares"), F.kll_sketch_agg_double("x", SKETCH_SIZE).alias("sketch"))


def _pooled(total: Column, part: Column) -> Column:
    """Mean and squared deviations of two sets of values taken together."""
    n = total["n"] + part["n"]
    gap = part["mean"] - total["mean"]
    return F.struct(n.alias("n"), (total["mean"] + gap * part["n"] / n).alias("mean"),
                    (total["squares"] + part["squares"] + gap * gap * total["n"] * part["n"] / n).alias("squares"))


def merged(profiles: DataFrame, *keys: str | Column) -> DataFrame:
    """Profiles merged per feature and ``keys``; without values, all but the counts are NULL."""
    moments = F.when(F.col("n_values") > 0, F.struct(F.col("n_values").cast("double").alias("n"), "mean", "squares"))
    sketch = F.when(F.col("n_values") > 0, F.col("sketch"))
    grouped = profiles.groupBy("feature_name", *keys).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_values").alias("n_values"), F.array_sort(F.collect_list(moments)).alias("_parts"),
        F.kll_merge_agg_double(sketch).alias("sketch"))
    start = F.struct(*[F.lit(0.0).alias(name) for name in ("n", "mean", "squares")])
    pooled = grouped.withColumn("_all", F.aggregate("_parts", start, _pooled))
    has_values = F.col("n_values") > 0
    return pooled.select(*[c for c in grouped.columns if c not in ("_parts", "sketch")],
                         *[F.when(has_values, c).alias(name) for name, c in (
                             ("mean", F.col("_all.mean")), ("squares", F.col("_all.squares")), ("sketch", F.col("sketch")))])


def deviation() -> Column:
    """Sample deviation of a merged profile; NULL below two values."""
    return F.when(F.col("n_values") > 1, F.sqrt(F.col("squares") / (F.col("n_values") - 1)))


def distance(one: str, other: str) -> Column:
    """Largest gap between the distribution functions of two sketches (Kolmogorov-Smirnov); NULL if one is.

    Each function rises by ``1 / GRID`` at each of its quantiles.  Walking
    through both sides' quantiles in order, the gap counts once all equal
    ones are passed.
    """
    levels = F.array(*[F.lit(i / GRID) for i in range(1, GRID + 1)])

    def steps(sketch: str, rise: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, levels), lambda x: F.struct(x.alias("at"), F.lit(rise).alias("rise")))

    start = F.struct(F.lit(float("-inf")).alias("at"), F.lit(0).alias("gap"), F.lit(0).alias("widest"))

    def walk(so_far: Column, step: Column) -> Column:
        passed = F.when(step["at"] > so_far["at"], F.abs(so_far["gap"])).otherwise(0)
        return F.struct(step["at"].alias("at"), (so_far["gap"] + step["rise"]).alias("gap"), F.greatest(so_far["widest"], passed).alias("widest"))

    widest = F.aggregate(F.array_sort(F.concat(steps(one, 1), steps(other, -1))), start, walk, lambda end: end["widest"] / F.lit(GRID))
    return F.when(F.col(one).isNotNull() & F.col(other).isNotNull(), widest)


def compare_spans(profiles: DataFrame, before: tuple, after: tuple) -> DataFrame:
    """Mean shift and distance of every feature between two spans of days, each ``(first, last)``.

    A feature without values in one of them has NULLs.
    """
    sides = [merged(profiles.where(F.col("day").between(*[F.lit(str(day)).cast("date") for day in span]))).select(
        "feature_name", F.col("mean").alias(f"mean_{name}"), F.col("sketch").alias(f"sketch_{name}"))
        for name, span in (("before", before), ("after", after))]
    return sides[0].join(sides[1], "feature_name", "full").select(
        "feature_name", "mean_before", "mean_after", (F.col("mean_after") - F.col("mean_before")).alias("mean_shift"),
        distance("sketch_before", "sketch_after").alias("ks_distance"))
