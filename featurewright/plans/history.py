"""Full refreshes, checks and repairs of stored feature history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright import session as S
from featurewright.functions import json_fields
from featurewright.functions.values import fill_zero, nan_to_null, ntz, threshold_flag, to_datetime
from featurewright.operators import cleaning, featurelog, latest, sequence
from featurewright.schemas import AGG_30D_FEATURES, FEATURE_NAMES
from featurewright.sources import tables
from featurewright.sources.store import FeatureStore


def audit(log: DataFrame, measures: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compare stored 30-day features with the cleaned transactions they summarise.

    All windows are answered by one sweep over transactions and window bounds,
    not by joining each version with its customer's transactions.
    """
    versions = log.where(F.col("entity_id").isNotNull() & F.col("feature_name").isin(AGG_30D_FEATURES))
    stored = (versions.groupBy("entity_id", "feature_name", "feature_ts")
              .agg(F.max(F.struct("created_at", nan_to_null("feature_value").alias("value")))["value"].alias("stored_value")))
    events = measures.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("entity_id"), F.col("transaction_ts").alias("feature_ts"), F.col("amount_filled").alias("amount"), F.col("high_value_flag").alias("high"))
    moments = versions.select("entity_id", "feature_ts").distinct()
    totals = sequence.trailing_totals(events, moments, "entity_id", "feature_ts", ["amount", "high"], [30])
    rows = F.nullif("cnt_30d", F.lit(0))
    avg_name, count_name, _ = AGG_30D_FEATURES
    value = (F.when(F.col("feature_name") == avg_name, F.col("amount_30d") / rows)
             .when(F.col("feature_name") == count_name, rows.cast("double")).otherwise(F.when(rows.isNotNull(), F.col("high_30d"))))
    compared = stored.join(totals, ["entity_id", "feature_ts"]).withColumn("recomputed_value", value)
    a, b = F.col("stored_value"), F.col("recomputed_value")
    same = (a.isNull() & b.isNull()) | F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.lit(1.0), F.abs(b)), F.lit(False))
    return compared.select("entity_id", "feature_name", "feature_ts", "stored_value", "recomputed_value", same.cast("int").alias("is_consistent"))


def audit_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored version of the 30-day features beside its value over all transactions known now."""
    return audit(tables.feature_log(spark, data_dir), cleaning.cleaned_measures(tables.transactions(spark, data_dir)))


AUDIT_FEATURE_HISTORY_SQL = """
WITH stored AS (
  SELECT entity_id, feature_name, feature_ts, CASE WHEN isnan(feature_value) THEN NULL ELSE feature_value END AS stored_value
  FROM feature_log
  WHERE entity_id IS NOT NULL AND feature_name IN ('avg_tx_amount_30d', 'tx_count_30d', 'high_value_tx_count_30d')
  QUALIFY row_number() OVER (PARTITION BY entity_id, feature_name, feature_ts
                             ORDER BY created_at DESC, CASE WHEN isnan(feature_value) THEN NULL ELSE feature_value END DESC NULLS LAST) = 1),
moments AS (SELECT DISTINCT entity_id, feature_ts FROM stored),
totals AS (
  SELECT m.entity_id, m.feature_ts, count(*) AS n, avg(CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END) AS mean,
         count(*) FILTER (WHERE amount >= 100 AND NOT isnan(amount)) AS high
  FROM moments m JOIN customer_transactions t ON t.customer_id = m.entity_id
       AND t.transaction_ts >= m.feature_ts - INTERVAL 30 DAY AND t.transaction_ts <= m.feature_ts
  GROUP BY m.entity_id, m.feature_ts),
compared AS (
  SELECT entity_id, feature_name, feature_ts, stored_value,
         CAST(CASE feature_name WHEN 'avg_tx_amount_30d' THEN mean WHEN 'tx_count_30d' THEN n ELSE high END AS DOUBLE) AS recomputed_value
  FROM stored LEFT JOIN totals USING (entity_id, feature_ts))
SELECT *, CASE WHEN stored_value IS NULL AND recomputed_value IS NULL
                 OR abs(stored_value - recomputed_value) <= 0.000001 * greatest(1, abs(recomputed_value)) THEN 1 ELSE 0 END AS is_consistent
FROM compared
"""


def rollback(store: FeatureStore, to: str | datetime) -> DataFrame:
    """Append versions that make the store serve what it served at ``to``; returns the appended rows.

    History stays as it is.  A feature that had no value then gets a version
    without one.  Nothing is appended where the values agree, so a second
    rollback to the same moment does nothing.
    """
    log = latest.versioned(store.log()).where(F.col("feature_name").isNotNull())
    version, then = F.struct(*latest.LOG_ORDER), (F.col("feature_ts") <= ntz(to)) & (F.col("created_at") <= ntz(to))
    pairs = (log.where(F.col("entity_id").isNotNull()).groupBy("entity_id", "feature_name")
             .agg(F.max(version)["feature_value"].alias("now"), F.max(F.when(then, version))["feature_value"].alias("feature_value")))
    newest, created_at = log.agg(F.max("feature_ts")).first()[0], S.write_time()
    if newest is not None:
        undone = pairs.where(~F.col("now").eqNullSafe(F.col("feature_value"))).withColumn("feature_ts", ntz(newest + timedelta(seconds=1)))
        store.append_log(featurelog.log_rows(undone, created_at, "rollback"))
    return store.own_log().where((F.col("created_at") == ntz(created_at)) & (F.col("source") == "rollback"))


def rollback_features(spark: SparkSession, data_dir: str, to: str = "2025-10-01 00:00:00", store_dir: str | None = None) -> DataFrame:
    """Undo what was written to the feature log after ``to``, without deleting anything."""
    log = tables.feature_log(spark, data_dir)
    store = FeatureStore(spark, store_dir, log) if store_dir else FeatureStore.fresh(spark)
    store.base_log = log
    return rollback(store, to)


#: What a rollback to 2025-10-01 appends, apart from ``created_at``.
ROLLBACK_ROWS_SQL = """
WITH v AS (SELECT * REPLACE (CASE WHEN isnan(feature_value) THEN NULL ELSE feature_value END AS feature_value) FROM feature_log WHERE entity_id IS NOT NULL),
     now AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY entity_id, feature_name
               ORDER BY feature_ts DESC, created_at DESC, feature_value DESC NULLS LAST) = 1),
     old AS (SELECT * FROM v WHERE feature_ts <= TIMESTAMP '2025-10-01' AND created_at <= TIMESTAMP '2025-10-01'
             QUALIFY row_number() OVER (PARTITION BY entity_id, feature_name
               ORDER BY feature_ts DESC, created_at DESC, feature_value DESC NULLS LAST) = 1)
SELECT entity_id || CASE feature_name WHEN 'avg_tx_amount_30d' THEN '_avg_tx_30d' ELSE '_' || feature_name END AS feature_id, entity_id, feature_name,
       old.feature_value, (SELECT max(feature_ts) + INTERVAL 1 SECOND FROM feature_log) AS feature_ts, 'rollback' AS source
FROM now LEFT JOIN old USING (entity_id, feature_name) WHERE now.feature_value IS DISTINCT FROM old.feature_value
"""


def full_feature_set(raw: DataFrame, as_of: str | datetime) -> DataFrame:
    """All eight stored features of every customer at one moment: ``entity_id, feature_name, feature_value``.

    One aggregation covers the 30-day and 365-day windows; payloads are parsed
    only inside the shorter one.  A feature without rows to compute it from
    is left out.
    """
    recent, year = (F.col("transaction_ts") >= ntz(to_datetime(as_of) - timedelta(days=days)) for days in (30, 365))
    amount, items = fill_zero("amount"), json_fields.items_field("metadata")
    quantity = F.aggregate(items, F.lit(0).cast("long"), lambda total, item: total + F.coalesce(item["qty"], F.lit(0)))
    has_promo = F.coalesce(json_fields.string_field("metadata", "promo") != "", F.lit(False)).cast("double")
    rows = raw.where(F.col("customer_id").isNotNull() & (F.col("transaction_ts") <= ntz(as_of)))
    wide = rows.groupBy("customer_id").agg(
        F.avg(F.when(recent, amount)).alias("avg_tx_amount_30d"), F.nullif(F.count_if(recent), F.lit(0)).alias("tx_count_30d"),
        F.sum(F.when(recent, threshold_flag("amount"))).alias("high_value_tx_count_30d"), F.sum(F.when(recent, amount)).alias("sum_tx_amount_30d"),
        F.datediff(ntz(as_of), F.max("transaction_ts")).alias("days_since_last_purchase"), F.avg(F.when(recent, has_promo)).alias("promo_share_30d"),
        F.avg(F.when(recent, quantity)).alias("avg_basket_qty_30d"), F.sum(F.when(year, amount)).alias("total_spent_365d"))
    return (wide.select(F.col("customer_id").alias("entity_id"), *[F.col(name).cast("double").alias(name) for name in FEATURE_NAMES])
            .unpivot("entity_id", FEATURE_NAMES, "feature_name", "feature_value").where(F.col("feature_value").isNotNull()))


def refresh_full_feature_set(spark: SparkSession, data_dir: str, as_of: str = "2025-10-01 00:00:00", store_dir: str | None = None) -> DataFrame:
    """Compute all eight features from raw transactions and append them to the log; returns the appended rows."""
    store, created_at = FeatureStore(spark, store_dir) if store_dir else FeatureStore.fresh(spark), S.write_time()
    long = full_feature_set(tables.transactions(spark, data_dir), as_of).withColumn("feature_ts", ntz(as_of))
    store.append_log(featurelog.log_rows(long, created_at, "sql_agg_30d"))
    return store.own_log(since=to_datetime(as_of)).where(F.col("created_at") == ntz(created_at))
