"""Turning wide feature rows into versioned log rows, and the refresh guard."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.functions.values import ntz, to_datetime
from featurewright.schemas import feature_id_suffix


def unpivot_features(wide: DataFrame, names: list[str], as_of: str | datetime, created_at: datetime,
                     source: str, key: str = "customer_id") -> DataFrame:
    """One log row per (entity, feature): values as doubles, stamped with versions.

    ``feature_id`` is the entity plus the feature's suffix; NULL entities are
    not written.  ``unpivot`` plans as a single Expand over one scan.
    """
    rows = (wide.where(F.col(key).isNotNull())
            .select(key, *[F.col(n).cast("double").alias(n) for n in names])
            .unpivot([key], names, "feature_name", "feature_value"))
    suffix = F.lit(None).cast("string")
    for n in names:
        suffix = F.when(F.col("feature_name") == F.lit(n), F.lit(feature_id_suffix(n))).otherwise(suffix)
    return rows.select(F.concat(F.col(key), suffix).alias("feature_id"),
                       F.col(key).alias("entity_id"), "feature_name", "feature_value",
                       F.lit(created_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("created_at"),
                       ntz(as_of).alias("feature_ts"), F.lit(source).alias("source"))


def log_rows(long: DataFrame, created_at: datetime, source: str, keep: list[str] | None = None) -> DataFrame:
    """Log rows from ``entity_id, feature_name, feature_value, feature_ts``, and the columns to ``keep``."""
    suffix = F.when(F.col("feature_name") == "avg_tx_amount_30d", feature_id_suffix("avg_tx_amount_30d")).otherwise(F.concat(F.lit("_"), "feature_name"))
    return long.select(F.concat("entity_id", suffix).alias("feature_id"), "entity_id", "feature_name", "feature_value",
                       F.lit(created_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("created_at"), "feature_ts", F.lit(source).alias("source"), *keep or [])


def recently_written(log: DataFrame, names: list[str], as_of: str | datetime,
                     within: timedelta = timedelta(hours=1)) -> DataFrame:
    """(entity_id, feature_name) pairs with a version in ``[as_of - within, as_of]``."""
    end = to_datetime(as_of)
    start = end - within
    return (log.where(F.col("entity_id").isNotNull() & F.col("feature_name").isin(names)
                      & (F.col("feature_ts") >= ntz(start)) & (F.col("feature_ts") <= ntz(end)))
            .select("entity_id", "feature_name").distinct())


def skip_fresh(candidates: DataFrame, log: DataFrame, names: list[str], as_of: str | datetime,
               within: timedelta = timedelta(hours=1)) -> DataFrame:
    """Drop candidate rows whose (entity, feature) was written within the guard period.

    A left-anti join on both keys guards each feature separately and, unlike
    ``NOT IN``, is not defeated by a NULL entity.
    """
    fresh = recently_written(log, names, as_of, within)
    return candidates.join(fresh, ["entity_id", "feature_name"], "left_anti")
