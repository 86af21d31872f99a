"""Feature transforms.

Transforms that learn statistics are split into ``fit_*`` (one distributed
aggregation returning a small, saveable set of numbers or a mapping table)
and ``apply_*`` (plain column arithmetic with the fitted numbers as literals),
so training and serving share them.  Whole-table statistics are computed with
an aggregation and applied as constants -- never with ``OVER ()`` windows,
which would pull every row into one partition.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.values import col, md5_bucket, nan_to_null
from featurewright.operators.quantiles import exact_column_medians, exact_quantile
from featurewright.operators.ranking import dense_codes


# ---- encodings --------------------------------------------------------------

def one_hot(c: str, values: list[str], prefix: str = "is_") -> list[Column]:
    """One 0/1 column per listed value (exact match); NULL or unknown give all zeros."""
    return [F.coalesce((F.col(c) == F.lit(v)), F.lit(False)).cast("int").alias(f"{prefix}{v}") for v in values]


def fit_target_encoding(df: DataFrame, category: str, target: str) -> DataFrame:
    """Mapping table: category, unsmoothed mean target, rows with a target."""
    return (df.where(F.col(category).isNotNull())
            .groupBy(category)
            .agg(F.avg(target).alias("target_mean"), F.count(target).alias("n_rows")))


def apply_target_encoding(df: DataFrame, mapping: DataFrame, category: str, out: str) -> DataFrame:
    """Replace the category by its mean target; unknown or NULL give NULL."""
    m = mapping.select(F.col(category), F.col("target_mean").alias(out))
    return df.join(m, category, "left")


def fit_label_encoding(df: DataFrame, label: str) -> DataFrame:
    """Mapping table (label, code): distinct non-NULL labels, codes in sorted order."""
    return dense_codes(df, label, "code")


def apply_label_encoding(df: DataFrame, mapping: DataFrame, label: str, out: str) -> DataFrame:
    m = mapping.select(F.col(label), F.col("code").cast("int").alias(out))
    return df.join(m, label, "left")


def decode_labels(df: DataFrame, mapping: DataFrame, code: str, out: str) -> DataFrame:
    m = mapping.select(F.col("code").cast("int").alias(code), F.col(mapping.columns[0]).alias(out))
    return df.join(m, code, "left")


def cross(a: str, b: str, sep: str = "|", null_token: str = "<null>") -> Column:
    """One category from two; a NULL part is written as ``null_token``."""
    return F.concat(F.coalesce(F.col(a), F.lit(null_token)), F.lit(sep), F.coalesce(F.col(b), F.lit(null_token)))


def missing_indicator(c: str) -> Column:
    return F.col(c).isNull().cast("int")


def hash_bucket(c: str, buckets: int = 1000) -> Column:
    return md5_bucket(c, buckets)


# ---- imputation -------------------------------------------------------------

@dataclass
class FittedValues:
    """Per-column constants learned by a fit step; JSON round-trips for reuse."""
    values: dict[str, float | str | None] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "FittedValues":
        return cls(**json.loads(text))


def fit_medians(df: DataFrame, cols: list[str]) -> FittedValues:
    """Exact median of each column's non-NULL values."""
    return FittedValues(exact_column_medians(df, cols))


def apply_fill(df: DataFrame, fitted: FittedValues, as_double: bool = True) -> DataFrame:
    """Replace NULL (and NaN) in each fitted column by its fitted value."""
    out = {}
    for c, v in fitted.values.items():
        x = nan_to_null(F.col(c).cast("double")) if as_double else F.col(c)
        out[c] = x if v is None else F.coalesce(x, F.lit(v))
    return df.withColumns(out)


def fit_mean(df: DataFrame, c: str) -> float | None:
    return df.agg(F.avg(F.col(c).cast("double"))).first()[0]


def fit_mode(df: DataFrame, c: str) -> str | None:
    """Most frequent non-NULL value; the smallest by code point on a tie.

    A grouped count plus a top-1 keeps memory bounded by the number of
    distinct values per task rather than in one aggregation buffer.
    """
    best = (df.where(F.col(c).isNotNull()).groupBy(c).count()
            .orderBy(F.col("count").desc(), F.col(c).asc()).limit(1).collect())
    return best[0][c] if best else None


# ---- scaling ----------------------------------------------------------------

@dataclass
class ScalerStats:
    """Means and deviations per column; ``ddof`` 0 is population, 1 is sample."""
    mean: dict[str, float | None]
    std: dict[str, float | None]
    ddof: int = 0

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "ScalerStats":
        return cls(**json.loads(text))


def fit_scaler(df: DataFrame, cols: list[str], ddof: int = 0) -> ScalerStats:
    std_fn = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = []
    for c in cols:
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"m_{c}"), std_fn(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first() if cols else None
    return ScalerStats({c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] for c in cols}, ddof)


def scaled(c: str | Column, stats: ScalerStats, name: str, zero_when_constant: bool = True) -> Column:
    """``(x - mean) / std``; a zero deviation gives 0 (or NULL when not ``zero_when_constant``)."""
    m, s = stats.mean.get(name), stats.std.get(name)
    x = col(c).cast("double")
    if m is None:
        return F.lit(None).cast("double")
    if not s:
        return F.when(x.isNotNull(), F.lit(0.0)) if zero_when_constant else F.lit(None).cast("double")
    return (x - F.lit(m)) / F.lit(s)


def apply_scaler(df: DataFrame, stats: ScalerStats, suffix: str = "") -> DataFrame:
    return df.withColumns({f"{c}{suffix}": scaled(c, stats, c) for c in stats.mean})


def minmax_bounds(df: DataFrame, c: str) -> tuple[float | None, float | None]:
    r = df.agg(F.min(c), F.max(c)).first()
    return r[0], r[1]


def minmax(c: str, lo: float | None, hi: float | None) -> Column:
    """``(x - lo) / (hi - lo)``; NULL when x is NULL or the column is constant."""
    if lo is None or hi is None or hi == lo:
        return F.lit(None).cast("double")
    return (F.col(c) - F.lit(lo)) / F.lit(hi - lo)


def zscore_sample(c: str, stats: ScalerStats) -> Column:
    """Whole-table z-score with the sample deviation; NULL when it is 0 or NULL."""
    return scaled(c, stats, c, zero_when_constant=False)


# ---- binning ----------------------------------------------------------------

def equal_width_bin(c: str, lo: float | None, hi: float | None, n: int) -> Column:
    """Bins 1..n of width (hi - lo) / n; the maximum lands in bin n."""
    x = F.col(c)
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(1))
    w = (hi - lo) / n
    # least() skips NULLs, so guard the NULL input explicitly
    return F.when(x.isNotNull(), F.least(F.floor((x - F.lit(lo)) / F.lit(w)) + F.lit(1), F.lit(n))).cast("int")


def quantile_edges(df: DataFrame, c: str, n: int) -> list[float]:
    """Exact interior edges of ``n`` quantile bins (linear interpolation)."""
    probs = [i / n for i in range(1, n)]
    return [e for e in exact_quantile(df, c, probs) if e is not None]


def edge_bin(c: str, edges: list[float]) -> Column:
    """1 + number of edges <= x, so equal values always share a bin."""
    x = F.col(c)
    count = F.lit(1)
    for e in edges:
        count = count + (x >= F.lit(e)).cast("int")
    return F.when(x.isNotNull(), count).cast("int")


# ---- labels -----------------------------------------------------------------

def median_split_label(df: DataFrame, value: str, out: str, high: str = "High Value",
                       low: str = "Low Value") -> DataFrame:
    """``high`` when the value is strictly above its exact median, else ``low``."""
    m = exact_column_medians(df, [value])[value]
    cond = F.col(value) > F.lit(m) if m is not None else F.lit(False)
    return df.withColumn(out, F.when(cond, F.lit(high)).otherwise(F.lit(low)))


def polynomial_2(a: str, b: str) -> dict[str, Column]:
    """Degree-2 terms of two columns: squares and the product."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    return {"a_sq": x * x, "b_sq": y * y, "a_x_b": x * y}
