"""Statistics, data-quality counts and drift of feature values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.operators.latest import latest_features
from featurewright.operators.quantiles import exact_quantiles
from featurewright.session import ensure_checkpoint_dir


def _value_stats(prefix_count: str = "total_features"):
    return [F.count(F.lit(1)).alias(prefix_count),
            F.avg("feature_value").alias("avg_feature_value"),
            F.min("feature_value").alias("min_feature_value"),
            F.max("feature_value").alias("max_feature_value"),
            F.stddev_samp("feature_value").alias("std_feature_value")]


def live_latest(log: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Latest rows whose entity and value are both present."""
    return latest_features(log, as_of).where(F.col("entity_id").isNotNull() & F.col("feature_value").isNotNull())


def feature_statistics(log: DataFrame, by_feature: bool = False) -> DataFrame:
    """Summary of the latest non-NULL values, pooled or one row per feature name."""
    latest = live_latest(log)
    if by_feature:
        aggs = _value_stats()
        return latest.groupBy("feature_name").agg(
            F.count_distinct("entity_id").alias("total_entities"), *aggs)
    return latest.agg(F.count_distinct("entity_id").alias("total_entities"),
                      F.count(F.lit(1)).alias("total_features"),
                      F.count_distinct("feature_name").alias("unique_feature_names"),
                      *_value_stats()[1:])


def count_entities(log: DataFrame, out: str = "customer_count") -> DataFrame:
    return log.agg(F.count_distinct("entity_id").alias(out))


def feature_quality(log: DataFrame, known_names: list[str]) -> DataFrame:
    """Null, invalid, unknown-name and duplicate counts over feature rows.

    Duplicates are counted with distinct counts over whole-row and version
    structs, which Spark plans as partial-aggregated shuffles; NULL fields
    compare equal inside a struct.
    """
    v = F.col("feature_value")
    whole_row = F.struct(*[F.col(c) for c in log.columns])
    version = F.struct("entity_id", "feature_name", "feature_ts")
    return (log.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(F.col("entity_id").isNull()).alias("null_entity"),
                    F.count_if(v.isNull() | F.isnan(v)).alias("null_value"),
                    F.count_if(v < 0).alias("negative_value"),
                    F.count_if(~F.coalesce(F.col("feature_name").isin(known_names), F.lit(False))).alias("unknown_name"),
                    F.count_distinct(whole_row).alias("distinct_rows"),
                    F.count_distinct(version).alias("distinct_versions"))
            .select("n_rows", "null_entity", "null_value", "negative_value", "unknown_name",
                    (F.col("n_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                    (F.col("n_rows") - F.col("distinct_versions")).alias("duplicate_versions")))


class QualityRuleError(ValueError):
    """Raised when feature rows break a configured quality rule."""


def check_quality(counts: DataFrame, rules: dict[str, int]) -> dict[str, int]:
    """Block a write: raise when a count exceeds its allowed maximum."""
    row = counts.first().asDict()
    broken = {k: row[k] for k, limit in rules.items() if row[k] > limit}
    if broken:
        raise QualityRuleError(f"feature quality rules failed: {broken}")
    return row


def approx_feature_quantiles(log: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each feature's latest values (Greenwald-Khanna sketch).

    Relative rank error is 1/accuracy; every returned value is one of the
    feature's values.
    """
    latest = live_latest(log)
    q = F.percentile_approx("feature_value", list(probs), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probs]
    return (latest.groupBy("feature_name")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("feature_name", "n_values", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]))


def feature_drift(log: DataFrame, t0: str | datetime, t1: str | datetime, bins: int = 10,
                  floor: float = 1e-6) -> DataFrame:
    """Mean shift and population stability index per feature between two moments.

    Bin edges are the exact deciles of the t0 values; both snapshots are
    binned with them and counted with one grouped aggregation.
    """
    ensure_checkpoint_dir(log.sparkSession)
    snap0 = live_latest(log, t0).select("feature_name", "feature_value", F.lit(0).alias("snap"))
    snap1 = live_latest(log, t1).select("feature_name", "feature_value", F.lit(1).alias("snap"))
    # both snapshots are read for the edges and for the bin counts
    both = snap0.unionByName(snap1).checkpoint()
    probs = [i / bins for i in range(1, bins)]
    edges = exact_quantiles(both.where(F.col("snap") == 0), "feature_value", probs, ["feature_name"])
    present = {k[0] for k in edges}
    if not present:
        spark = log.sparkSession
        return spark.createDataFrame([], "feature_name string, mean_t0 double, mean_t1 double, mean_shift double, psi double")
    bin_expr = F.lit(None).cast("int")
    for name in sorted(present):
        count = F.lit(1)
        for p in probs:
            count = count + (F.col("feature_value") >= F.lit(edges[(name,)][p])).cast("int")
        bin_expr = F.when(F.col("feature_name") == F.lit(name), count).otherwise(bin_expr)
    counts = (both.where(F.col("feature_name").isin(sorted(present)))
              .groupBy("feature_name", "snap", bin_expr.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("feature_value").alias("s")))
    totals = counts.groupBy("feature_name", "snap").agg(F.sum("n").alias("total"), F.sum("s").alias("sum"))
    means = (totals.groupBy("feature_name")
             .agg(F.max(F.when(F.col("snap") == 0, F.col("sum") / F.col("total"))).alias("mean_t0"),
                  F.max(F.when(F.col("snap") == 1, F.col("sum") / F.col("total"))).alias("mean_t1"),
                  F.count(F.lit(1)).alias("n_snaps"))
             .where(F.col("n_snaps") == 2))
    grid = (totals.select("feature_name").distinct()
            .select("feature_name", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    shares = (counts.join(totals, ["feature_name", "snap"]).select(
        "feature_name", "bin", "snap", (F.col("n") / F.col("total")).alias("share")))
    wide = (grid.join(shares.groupBy("feature_name", "bin").agg(
        F.max(F.when(F.col("snap") == 0, F.col("share"))).alias("s0"),
        F.max(F.when(F.col("snap") == 1, F.col("share"))).alias("s1")), ["feature_name", "bin"], "left")
        .select("feature_name",
                F.greatest(F.coalesce("s0", F.lit(0.0)), F.lit(floor)).alias("s0"),
                F.greatest(F.coalesce("s1", F.lit(0.0)), F.lit(floor)).alias("s1")))
    psi = wide.groupBy("feature_name").agg(
        F.sum((F.col("s1") - F.col("s0")) * F.log(F.col("s1") / F.col("s0"))).alias("psi"))
    return (means.join(psi, "feature_name")
            .select("feature_name", "mean_t0", "mean_t1", (F.col("mean_t1") - F.col("mean_t0")).alias("mean_shift"), "psi"))

