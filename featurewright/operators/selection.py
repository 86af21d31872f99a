"""Filter-style feature selection statistics as grouped aggregations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _long(df: DataFrame, features: list[str], other: str, value_type: str) -> DataFrame:
    """(feature, value, other) rows, one per input row and feature (an Expand)."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast(value_type).alias("value"), F.col(other).alias("other"))
        for f in features])).alias("kv")).select("kv.feature", "kv.value", "kv.other")


def _contingency(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Cell counts with their row, column and grand totals per feature."""
    cells = (_long(df, features, label, "string").where(F.col("value").isNotNull())
             .groupBy("feature", "value", "other").agg(F.count(F.lit(1)).alias("o")))
    rows = cells.groupBy("feature", "value").agg(F.sum("o").alias("r"))
    cols = cells.groupBy("feature", "other").agg(F.sum("o").alias("c"))
    sizes = cells.groupBy("feature").agg(F.sum("o").alias("n"))
    return (cells.join(rows, ["feature", "value"]).join(cols, ["feature", "other"]).join(sizes, "feature")
            .select("feature", "value", "other", F.col("o").cast("double").alias("o"), F.col("r").cast("double").alias("r"),
                    F.col("c").cast("double").alias("c"), F.col("n").cast("double").alias("n")))


def chi_square(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Chi-square statistic, degrees of freedom and rows per categorical feature.

    Uses chi2 = N * (sum O^2 / (R * C) - 1), which sums over observed cells
    only yet equals the sum over every cell of the full table, empty ones
    included.
    """
    t = _contingency(df, features, label)
    return (t.groupBy("feature")
            .agg(F.sum(F.col("o") * F.col("o") / (F.col("r") * F.col("c"))).alias("_q"),
                 F.first("n").alias("_n"),
                 F.count_distinct("value").alias("_rv"), F.count_distinct("other").alias("_cv"))
            .select("feature", (F.col("_n") * (F.col("_q") - F.lit(1.0))).alias("chi2"),
                    ((F.col("_rv") - 1) * (F.col("_cv") - 1)).cast("long").alias("dof"),
                    F.col("_n").cast("long").alias("n_rows")))


def mutual_info(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Mutual information in nats between each categorical feature and the label."""
    t = _contingency(df, features, label)
    term = (F.col("o") / F.col("n")) * F.log(F.col("o") * F.col("n") / (F.col("r") * F.col("c")))
    return (t.groupBy("feature")
            .agg(F.greatest(F.sum(term), F.lit(0.0)).alias("mutual_info"), F.first("n").cast("long").alias("n_rows")))


def correlation(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Pearson correlation of each feature with the target over rows where both exist.

    NULL when fewer than two pairs or either side is constant.
    """
    both = F.col("value").isNotNull() & F.col("other").isNotNull()
    pairs = _long(df, features, target, "double").select(
        "feature", F.when(both, F.col("value")).alias("value"), F.when(both, F.col("other")).alias("other"))
    return (pairs.groupBy("feature")
            .agg(F.count("value").alias("n_pairs"), F.covar_samp("value", "other").alias("_cov"),
                 F.stddev_samp("value").alias("_sx"), F.stddev_samp("other").alias("_sy"))
            .select("feature", "n_pairs",
                    F.when((F.col("n_pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
                           F.col("_cov") / (F.col("_sx") * F.col("_sy"))).alias("correlation")))


def lasso(df: DataFrame, features: list[str], target: str, penalty: float = 0.1) -> dict[str, float]:
    """Coefficients of an L1-regularised linear model on standardised columns.

    They minimise ``sum((y - x b)^2) / 2n + penalty * sum(|b|)``, where y and
    each feature have mean 0 and population deviation 1; a constant one is 0.
    Rows need all values.  One aggregation yields every covariance; the
    descent then works on this small matrix alone.
    """
    names = [*features, target]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    cells = df.agg(*[F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")) for a, b in pairs]).first()
    cov = np.zeros((len(names), len(names)))
    for (a, b), value in zip(pairs, cells):
        cov[names.index(a), names.index(b)] = cov[names.index(b), names.index(a)] = value or 0.0
    deviation = np.sqrt(np.diag(cov))
    scale = np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    corr = cov * np.outer(scale, scale)
    gram, with_target = corr[:-1, :-1], corr[:-1, -1]
    b = np.zeros(len(features))
    for _ in range(100_000):
        before = b.copy()
        for j in np.flatnonzero(scale[:-1]):
            rest = with_target[j] - gram[j] @ b + gram[j, j] * b[j]
            b[j] = np.sign(rest) * max(abs(rest) - penalty, 0.0) / gram[j, j]
        if np.abs(b - before).max(initial=0.0) < 1e-13:
            break
    return dict(zip(features, b.tolist()))
