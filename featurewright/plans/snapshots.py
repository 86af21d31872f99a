"""Jobs over the wide snapshot table: writes, latest and point-in-time reads,
and numeric transforms of snapshot columns."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.values import date_lit, nan_to_null, ntz
from featurewright.operators import latest, transforms
from featurewright.schemas import PRODUCT_CATEGORIES
from featurewright.sources import tables
from featurewright.sources.store import FeatureStore

SNAPSHOT_AT = "2025-10-01 00:00:00"
NUMERIC = ["total_purchases", "total_spent", "avg_purchase_amount", "days_since_last_purchase"]
KEYS = ["customer_id", "feature_timestamp", "feature_version"]


def _store(spark, store_dir):
    return FeatureStore(spark, store_dir) if store_dir else FeatureStore.fresh(spark)


def save_params(spark: SparkSession, path: str, params: dict) -> None:
    """Save fitted parameters as one JSON row next to the store's tables."""
    spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1).write.mode("overwrite").json(path)


def load_params(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.json(path).first()["params"])


def purchase_snapshot(profiles: DataFrame, purchases: DataFrame, at: str) -> DataFrame:
    """Typed wide purchase features per customer as of ``at``, version 1.

    Purchases are reduced per customer first (partial aggregation), then
    joined to the customer master, so a heavy buyer is one row in the join.
    Money is summed as decimals, so rounding is exact and independent of the
    summation order.
    """
    day = date_lit(at)
    amount = F.col("sale_amount").cast("decimal(18,2)")
    per_customer = (purchases.where(F.col("purchase_date") <= day)
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("s"), F.count(amount).alias("k"),
                         F.max("purchase_date").alias("last")))
    joined = profiles.select("customer_id").join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id",
        ntz(at).alias("feature_timestamp"),
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("total_purchases"),
        F.coalesce(F.round(F.col("s"), 2), F.lit(0)).cast("decimal(18,2)").alias("total_spent"),
        F.round(F.try_divide(F.col("s"), F.col("k")), 2).cast("decimal(10,2)").alias("avg_purchase_amount"),
        F.datediff(day, F.col("last")).alias("days_since_last_purchase"),
        F.lit(1).alias("feature_version"))


def wide_snapshot_write(spark: SparkSession, data_dir: str, at: str = SNAPSHOT_AT,
                        store_dir: str | None = None) -> DataFrame:
    """Append a typed purchase snapshot per customer at ``at``; returns the rows written."""
    store = _store(spark, store_dir)
    snap = purchase_snapshot(tables.profiles(spark, data_dir), tables.purchases(spark, data_dir), at)
    store.write_wide(snap)
    return store.wide().where(F.col("feature_timestamp") == ntz(at))


WIDE_SNAPSHOT_WRITE_SQL = """
WITH s AS (SELECT customer_id, count(*) AS n, sum(CAST(sale_amount AS DECIMAL(18,2))) AS s, count(sale_amount) AS k,
                  CAST(sum(CAST(sale_amount AS DECIMAL(18,2))) * 100 AS BIGINT) AS c, max(purchase_date) AS last
           FROM purchases WHERE purchase_date <= DATE '2025-10-01' GROUP BY customer_id)
SELECT p.customer_id, TIMESTAMP '2025-10-01 00:00:00' AS feature_timestamp,
       CAST(coalesce(s.n, 0) AS INTEGER) AS total_purchases,
       CAST(coalesce(round(s.s, 2), 0) AS DECIMAL(18,2)) AS total_spent,
       CAST(sign(s.c) * ((2 * abs(s.c) + s.k) // (2 * s.k)) / 100 AS DECIMAL(10,2)) AS avg_purchase_amount,
       CAST(DATE '2025-10-01' - s.last AS INTEGER) AS days_since_last_purchase,
       1 AS feature_version
FROM customer_profiles p LEFT JOIN s ON p.customer_id = s.customer_id
"""


_SNAP_ORDER = ("feature_timestamp DESC, feature_version DESC, total_spent DESC NULLS LAST, "
               "total_purchases DESC NULLS LAST, avg_purchase_amount DESC NULLS LAST, "
               "days_since_last_purchase DESC NULLS LAST")


def wide_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest whole snapshot row per customer."""
    return latest.latest_snapshot(tables.snapshots(spark, data_dir))


WIDE_LATEST_SQL = f"""
SELECT customer_id, feature_timestamp, total_purchases, total_spent, avg_purchase_amount, days_since_last_purchase,
       feature_version
FROM customer_feature_snapshots QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_SNAP_ORDER}) = 1
"""


def wide_point_in_time(spark: SparkSession, data_dir: str, at: str = "2025-07-01 02:05:00") -> DataFrame:
    """Newest whole snapshot row per customer at or before ``at``."""
    return latest.latest_snapshot(tables.snapshots(spark, data_dir), as_of=at)


WIDE_POINT_IN_TIME_SQL = f"""
SELECT customer_id, feature_timestamp, total_purchases, total_spent, avg_purchase_amount, days_since_last_purchase,
       feature_version
FROM customer_feature_snapshots WHERE feature_timestamp <= TIMESTAMP '2025-07-01 02:05:00'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_SNAP_ORDER}) = 1
"""


def filter_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest snapshot per customer, kept when it shows at least one purchase."""
    return latest.latest_snapshot(tables.snapshots(spark, data_dir)).where(F.col("total_purchases") > 0)


FILTER_TRAINING_ROWS_SQL = f"SELECT * FROM ({WIDE_LATEST_SQL}) WHERE total_purchases > 0"


def _numeric_snapshots(spark, data_dir):
    s = tables.snapshots(spark, data_dir)
    return s.select(*KEYS, *[F.col(c).cast("double").alias(c) for c in NUMERIC])


def impute_median(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fill missing snapshot values with each column's exact median; the medians are saved."""
    rows = _numeric_snapshots(spark, data_dir)
    fitted = transforms.fit_medians(rows, NUMERIC)
    save_params(spark, _store(spark, store_dir).path("models/snapshot_medians"), fitted.values)
    return transforms.apply_fill(rows, fitted)


IMPUTE_MEDIAN_SQL = ("SELECT customer_id, feature_timestamp, feature_version, "
                     + ", ".join(f"coalesce(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) "
                                 f"FROM customer_feature_snapshots)) AS {c}" for c in NUMERIC)
                     + " FROM customer_feature_snapshots")


def standard_scale(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Centre purchases and spend and divide by the population deviation; the statistics are saved."""
    rows = _numeric_snapshots(spark, data_dir)
    cols = ["total_purchases", "total_spent"]
    stats = transforms.fit_scaler(rows, cols, ddof=0)
    save_params(spark, _store(spark, store_dir).path("models/snapshot_scaler"), {"mean": stats.mean, "std": stats.std})
    return rows.select(*KEYS, *[transforms.scaled(c, stats, c).alias(f"{c}_z") for c in cols])


STANDARD_SCALE_SQL = ("SELECT customer_id, feature_timestamp, feature_version, "
                      + ", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN (SELECT stddev_pop({c}) FROM customer_feature_snapshots) = 0 "
                                  f"THEN 0.0 ELSE ({c} - (SELECT avg(CAST({c} AS DOUBLE)) FROM customer_feature_snapshots)) "
                                  f"/ (SELECT stddev_pop(CAST({c} AS DOUBLE)) FROM customer_feature_snapshots) END AS {c}_z"
                                  for c in ["total_purchases", "total_spent"])
                      + " FROM customer_feature_snapshots")


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares and product of purchase count and days since the last purchase."""
    rows = _numeric_snapshots(spark, data_dir)
    terms = transforms.polynomial_2("total_purchases", "days_since_last_purchase")
    return rows.select(*KEYS, F.col("total_purchases").alias("a"), F.col("days_since_last_purchase").alias("b"),
                       *[c.alias(n) for n, c in terms.items()])


POLYNOMIAL_FEATURES_SQL = """
SELECT customer_id, feature_timestamp, feature_version, CAST(total_purchases AS DOUBLE) AS a,
       CAST(days_since_last_purchase AS DOUBLE) AS b,
       CAST(total_purchases AS DOUBLE) * total_purchases AS a_sq,
       CAST(days_since_last_purchase AS DOUBLE) * days_since_last_purchase AS b_sq,
       CAST(total_purchases AS DOUBLE) * days_since_last_purchase AS a_x_b
FROM customer_feature_snapshots
"""


def impute_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing days-since-last-purchase from a least-squares fit on count and spend; without complete rows, they stay missing."""
    from featurewright.operators.models import fit_least_squares
    rows = _numeric_snapshots(spark, data_dir)
    target, predictors = "days_since_last_purchase", ["total_purchases", "total_spent"]
    complete = rows.where(F.col(target).isNotNull() & F.col(predictors[0]).isNotNull() & F.col(predictors[1]).isNotNull())
    if complete.isEmpty():
        return rows.select(*KEYS, F.col(target).alias("days_filled"))
    intercept, coefs = fit_least_squares(complete, predictors, target)
    pred = F.lit(intercept)
    for c, b in zip(predictors, coefs):
        pred = pred + F.lit(b) * F.col(c)
    return rows.select(*KEYS, F.coalesce(F.col(target), pred).alias("days_filled"))


IMPUTE_MODEL_SQL = """
WITH f AS (SELECT CAST(days_since_last_purchase AS DOUBLE) AS y, CAST(total_purchases AS DOUBLE) AS x1,
                  CAST(total_spent AS DOUBLE) AS x2
           FROM customer_feature_snapshots
           WHERE days_since_last_purchase IS NOT NULL AND total_purchases IS NOT NULL AND total_spent IS NOT NULL),
     m AS (SELECT avg(y) my, avg(x1) m1, avg(x2) m2 FROM f),
     s AS (SELECT sum((x1 - m1) * (x1 - m1)) s11, sum((x1 - m1) * (x2 - m2)) s12, sum((x2 - m2) * (x2 - m2)) s22,
                  sum((x1 - m1) * (y - my)) s1y, sum((x2 - m2) * (y - my)) s2y FROM f, m),
     b AS (SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
                  (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2 FROM s)
SELECT customer_id, feature_timestamp, feature_version,
       coalesce(CAST(days_since_last_purchase AS DOUBLE),
                (my - b1 * m1 - b2 * m2) + b1 * total_purchases + b2 * CAST(total_spent AS DOUBLE)) AS days_filled
FROM customer_feature_snapshots, m, b
"""




def customer_training_table(spark: SparkSession, data_dir: str, at: str = "2025-10-01", store_dir: str | None = None) -> DataFrame:
    """Demographics, purchase behaviour and category flags of every customer with a purchase by ``at``, written as a table."""
    day, amount, age = date_lit(at), nan_to_null("sale_amount"), F.col("age")
    recent = F.col("purchase_date") >= F.date_sub(day, 30)
    behaviour = tables.purchases(spark, data_dir).where(F.col("purchase_date") <= day).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_purchases"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_spent"), F.avg(amount).alias("avg_purchase_amount"),
        F.datediff(day, F.max("purchase_date")).alias("days_since_last_purchase"), F.count_if(recent).alias("recent_purchases"),
        F.coalesce(F.sum(F.when(recent, amount)), F.lit(0.0)).alias("recent_spent"),
        *[F.max(F.when(F.col("category") == c, 1).otherwise(0)).alias(f"is_{c}_buyer") for c in PRODUCT_CATEGORIES])
    age_group = F.when(age < 0, None).when(age <= 20, "0-20").when(age <= 40, "21-40").when(age <= 60, "41-60").when(age > 60, "61+")
    people = tables.profiles(spark, data_dir).select("customer_id", "age", age_group.alias("age_group"), "gender", "customer_segment")
    store = _store(spark, store_dir)
    table = people.join(behaviour, "customer_id")
    table.write.mode("overwrite").parquet(store.path("customer_training_table"))
    return store.read("customer_training_table", table.schema)


CUSTOMER_TRAINING_TABLE_SQL = f"""
WITH p AS (SELECT * REPLACE (CASE WHEN isnan(sale_amount) THEN NULL ELSE sale_amount END AS sale_amount), purchase_date >= DATE '2025-09-01' AS recent
           FROM purchases WHERE purchase_date <= DATE '2025-10-01')
SELECT c.customer_id, any_value(age), any_value(CASE WHEN age < 0 THEN NULL WHEN age <= 20 THEN '0-20' WHEN age <= 40 THEN '21-40' WHEN age <= 60 THEN '41-60' WHEN age > 60 THEN '61+' END),
       any_value(gender), any_value(customer_segment), count(*), coalesce(sum(sale_amount), 0.0), avg(sale_amount),
       CAST(DATE '2025-10-01' - max(purchase_date) AS INTEGER), count(*) FILTER (WHERE recent), coalesce(sum(sale_amount) FILTER (WHERE recent), 0.0),
       {", ".join(f"max(CASE WHEN category = '{c}' THEN 1 ELSE 0 END)" for c in PRODUCT_CATEGORIES)}
FROM customer_profiles c JOIN p USING (customer_id) GROUP BY c.customer_id
"""
