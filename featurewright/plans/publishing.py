"""Checked publication of arriving feature versions, and profiles of what is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurewright import session as S
from featurewright.functions.values import ntz
from featurewright.operators import distributions, monitoring
from featurewright.schemas import FEATURE_NAMES
from featurewright.sources import tables
from featurewright.sources.store import LOG_COLUMNS, FeatureStore

PROFILES = "feature_profiles"


def judge(batch: DataFrame, names: list[str]) -> DataFrame:
    """The rows of a batch with their ``problem``, NULL for those fit to be published.

    Of versions of one entity, feature and time, the first by write time,
    value, source and id (all descending) is fit.  It is found by an
    aggregation that starts before the shuffle, and marked through row
    numbers, so a version with very many copies burdens no single task.  The
    numbered rows are written once, as numbers may differ when rows are read
    again.
    """
    spark, value = batch.sparkSession, F.col("feature_value")
    problem = (F.when(F.col("entity_id").isNull(), "no entity")
               .when(~F.coalesce(F.col("feature_name").isin(names), F.lit(False)), "unknown name")
               .when(value.isNull() | F.isnan(value) | (F.abs(value) == float("inf")), "no value"))
    staged = batch.select(LOG_COLUMNS).withColumn("_row", F.monotonically_increasing_id()).withColumn("_problem", problem)
    path = S.new_run_dir(spark, "judged")
    staged.write.parquet(path)
    staged = spark.read.schema(staged.schema).parquet(path)
    first = F.max(F.struct("created_at", "feature_value", "source", "feature_id", "_row"))["_row"]
    fit = (staged.where(F.col("_problem").isNull()).groupBy("entity_id", "feature_name", "feature_ts").agg(first.alias("_row"))
           .select("_row", F.lit(True).alias("_first")))
    late = F.when(F.col("_first").isNull(), "superseded")
    return staged.join(fit, "_row", "left").select(*LOG_COLUMNS, F.coalesce("_problem", late).alias("problem"))


def publish(store: FeatureStore, batch: DataFrame, batch_id: str, rules: dict[str, int] | None = None) -> DataFrame:
    """Publish a batch's good rows to the store's log in one step, quarantine the others; returns all with their problem.

    ``rules`` name the most rows that each problem may have; when one is
    exceeded, nothing is published or quarantined.  A batch that was
    published before is left as it is, so a job can simply run again.
    """
    if not store.is_published(batch_id):
        judged = judge(batch, FEATURE_NAMES)
        if rules:
            found = dict.fromkeys(rules, 0) | {row["problem"]: row["count"] for row in judged.groupBy("problem").count().collect()}
            broken = {name: found[name] for name, limit in rules.items() if found[name] > limit}
            if broken:
                raise monitoring.QualityRuleError(f"feature batch {batch_id!r} breaks its rules: {broken}")
        store.quarantine_features(judged.where(F.col("problem").isNotNull()), batch_id)
        store.publish_features(judged.where(F.col("problem").isNull()), batch_id)
    good = store.published_features([batch_id]).withColumn("problem", F.lit(None).cast("string"))
    return good.unionByName(store.quarantined_features(batch_id))


def publish_feature_batch(spark: SparkSession, data_dir: str, since: str = "2025-10-01 00:00:00", store_dir: str | None = None,
                          batch_id: str = "arrivals") -> DataFrame:
    """Take the log rows written from ``since`` on as an arriving batch and publish it over the older ones."""
    log, arrived = tables.feature_log(spark, data_dir), F.col("created_at") >= ntz(since)
    store = FeatureStore(spark, store_dir) if store_dir else FeatureStore.fresh(spark)
    store.base_log = log.where(~arrived)
    return publish(store, log.where(arrived), batch_id)


PUBLISH_FEATURE_BATCH_SQL = f"""
WITH b AS (SELECT *, CASE WHEN entity_id IS NULL THEN 'no entity'
                          WHEN feature_name NOT IN ({", ".join(f"'{name}'" for name in FEATURE_NAMES)}) THEN 'unknown name'
                          WHEN feature_value IS NULL OR NOT isfinite(feature_value) THEN 'no value' END AS p
           FROM feature_log WHERE created_at >= TIMESTAMP '2025-10-01')
SELECT feature_id, entity_id, feature_name, feature_value, created_at, feature_ts, source,
       CASE WHEN p IS NOT NULL THEN p
            WHEN row_number() OVER (PARTITION BY p, entity_id, feature_name, feature_ts
                                    ORDER BY created_at DESC, feature_value DESC, source DESC, feature_id DESC) > 1 THEN 'superseded' END AS problem
FROM b
"""


def profile_features(store: FeatureStore, rows: DataFrame, run: str) -> None:
    """Add the daily profiles of newly stored rows; repeating a run replaces its profiles."""
    store.write_batch(distributions.daily_profiles(rows), PROFILES, run)


def feature_profiles(store: FeatureStore) -> DataFrame:
    """Profiles of all runs, several for a day that several runs wrote to."""
    return store.read(PROFILES, distributions.PROFILE)


def monthly_distributions(profiles: DataFrame) -> DataFrame:
    """Each feature's months, described and compared with its latest earlier month that has values."""
    months = distributions.merged(profiles, F.trunc("day", "month").alias("month"))
    earlier = Window.partitionBy("feature_name").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    compared = months.withColumn("before", F.last("sketch", ignorenulls=True).over(earlier))
    median = F.when(F.col("sketch").isNotNull(), F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
    return compared.select("feature_name", "month", "n_rows", "n_values", F.col("mean").alias("mean_value"),
                           distributions.deviation().alias("std_value"), median.alias("median_value"),
                           distributions.distance("before", "sketch").alias("ks_distance"))


def monitor_feature_distributions(spark: SparkSession, data_dir: str, store_dir: str | None = None, run: str = "all") -> DataFrame:
    """Profile the feature log by day and report from the profiles how each month moved from the one before."""
    store = FeatureStore(spark, store_dir) if store_dir else FeatureStore.fresh(spark)
    profile_features(store, tables.feature_log(spark, data_dir), run)
    return monthly_distributions(feature_profiles(store))
