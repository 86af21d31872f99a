"""Jobs over the raw transaction table: cleaning, extraction, 30-day aggregates
and calendar/channel encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions import temporal
from featurewright.functions.values import nan_to_null
from featurewright.operators import aggregates, cleaning, transforms
from featurewright.schemas import CHANNELS
from featurewright.sources import tables
from featurewright.sources.store import FeatureStore

AS_OF = "2025-10-01 00:00:00"


def clean_transactions(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild the cleaned transaction table and return it as written."""
    store = FeatureStore(spark, store_dir) if store_dir else FeatureStore.fresh(spark)
    store.write_cleaned(cleaning.clean_transactions(tables.transactions(spark, data_dir)))
    return store.cleaned()


# Shared DuckDB fragments: cleaned rows and the 30-day window.
_CLEANED_SQL = """
  SELECT *,
         CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount_filled,
         CASE WHEN amount >= 100 AND NOT isnan(amount) THEN 1 ELSE 0 END AS high_value_flag
  FROM customer_transactions WHERE transaction_ts IS NOT NULL"""
_WINDOW_SQL = ("transaction_ts >= TIMESTAMP '2025-09-01 00:00:00' "
               "AND transaction_ts <= TIMESTAMP '2025-10-01 00:00:00'")
_PROMO_SQL = ("CASE WHEN json_valid(metadata) AND json_type(metadata, '$.promo') = 'VARCHAR' "
              "THEN json_extract_string(metadata, '$.promo') END")

CLEAN_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, transaction_ts, amount, channel, metadata, loaded_at,
       coalesce({_PROMO_SQL}, 'NO_PROMO') AS promo_code,
       CAST(transaction_ts AS DATE) AS tx_date,
       CAST(dayofweek(transaction_ts) + 1 AS INTEGER) AS day_of_week,
       amount_filled, CAST(high_value_flag AS INTEGER) AS high_value_flag
FROM ({_CLEANED_SQL})
"""


def customer_agg_30d(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Average filled amount, count and high-value count per customer, 30 days to as_of."""
    return aggregates.customer_agg_30d(cleaning.cleaned_measures(tables.transactions(spark, data_dir)), as_of)


CUSTOMER_AGG_30D_SQL = f"""
SELECT customer_id, avg(amount_filled) AS avg_tx_amount_30d, count(*) AS tx_count_30d,
       CAST(sum(high_value_flag) AS BIGINT) AS high_value_tx_count_30d
FROM ({_CLEANED_SQL}) WHERE {_WINDOW_SQL}
GROUP BY customer_id
"""


def trailing_sum(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Sum of filled amounts per customer over the 30 days up to as_of."""
    return aggregates.trailing_sum(cleaning.cleaned_measures(tables.transactions(spark, data_dir)), as_of)


TRAILING_SUM_SQL = f"""
SELECT customer_id, sum(amount_filled) AS sum_tx_amount_30d
FROM ({_CLEANED_SQL}) WHERE {_WINDOW_SQL}
GROUP BY customer_id
"""


def extract_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promo code out of every raw row's JSON payload."""
    return cleaning.extract_promo(tables.transactions(spark, data_dir))


EXTRACT_PROMO_SQL = f"""
SELECT transaction_id, customer_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       {_PROMO_SQL} AS promo_code
FROM customer_transactions
"""


def preview_transactions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A small preview of raw rows with their promo code (rows in no defined order)."""
    return cleaning.extract_promo(tables.transactions(spark, data_dir)).limit(n)


def extract_recent(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Rows of the last 30 days with promo and item list, newest first."""
    return cleaning.extract_recent(tables.transactions(spark, data_dir), as_of)


EXTRACT_RECENT_SQL = f"""
SELECT transaction_id, customer_id, transaction_ts,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, channel,
       {_PROMO_SQL} AS promo,
       CASE WHEN json_valid(metadata) AND json_type(metadata, '$.items') = 'ARRAY' THEN
         list_transform(CAST(json_extract(metadata, '$.items') AS JSON[]), lambda e: {{
           'sku': CASE WHEN json_type(e, '$.sku') = 'VARCHAR' THEN json_extract_string(e, '$.sku') END,
           'qty': CASE WHEN json_type(e, '$.qty') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, '$.qty') AS INTEGER)
                       WHEN json_type(e, '$.qty') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.qty'), '[0-9]+')
                       THEN TRY_CAST(json_extract_string(e, '$.qty') AS INTEGER) END}})
       END AS items
FROM customer_transactions WHERE {_WINDOW_SQL}
ORDER BY transaction_ts DESC
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, weekday (Sunday = 1), quarter and hour of each transaction."""
    raw = tables.transactions(spark, data_dir).where(F.col("transaction_ts").isNotNull())
    parts = temporal.calendar_parts("transaction_ts")
    return raw.select("transaction_id", "transaction_ts", *[c.alias(n) for n, c in parts.items()])


CALENDAR_FEATURES_SQL = """
SELECT transaction_id, transaction_ts,
       CAST(year(transaction_ts) AS INTEGER) AS year, CAST(month(transaction_ts) AS INTEGER) AS month,
       CAST(day(transaction_ts) AS INTEGER) AS day_of_month,
       CAST(dayofweek(transaction_ts) + 1 AS INTEGER) AS day_of_week,
       CAST(quarter(transaction_ts) AS INTEGER) AS quarter, CAST(hour(transaction_ts) AS INTEGER) AS hour
FROM customer_transactions WHERE transaction_ts IS NOT NULL
"""


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Weekend' or 'Weekday' and a 0/1 flag for each transaction."""
    raw = tables.transactions(spark, data_dir).where(F.col("transaction_ts").isNotNull())
    weekend = temporal.is_weekend("transaction_ts")
    return raw.select("transaction_id", "transaction_ts",
                      F.when(weekend, "Weekend").otherwise("Weekday").alias("day_type"),
                      weekend.cast("int").alias("is_weekend"))


WEEKEND_FLAG_SQL = """
SELECT transaction_id, transaction_ts,
       CASE WHEN dayofweek(transaction_ts) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(CASE WHEN dayofweek(transaction_ts) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM customer_transactions WHERE transaction_ts IS NOT NULL
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per sales channel (web, app, pos), none dropped."""
    raw = tables.transactions(spark, data_dir)
    return raw.select("transaction_id", "channel", *transforms.one_hot("channel", CHANNELS, prefix="is_"))


ONE_HOT_ENCODE_SQL = """
SELECT transaction_id, channel,
       CAST(coalesce(channel = 'web', false) AS INTEGER) AS is_web,
       CAST(coalesce(channel = 'app', false) AS INTEGER) AS is_app,
       CAST(coalesce(channel = 'pos', false) AS INTEGER) AS is_pos
FROM customer_transactions
"""


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed mean amount per sales channel (the fitted target encoding)."""
    raw = tables.transactions(spark, data_dir).where(F.col("transaction_ts").isNotNull())
    return transforms.fit_target_encoding(raw.withColumn("amount", nan_to_null("amount")), "channel", "amount")


TARGET_ENCODE_SQL = """
SELECT channel, avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS target_mean,
       count(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS n_rows
FROM customer_transactions WHERE transaction_ts IS NOT NULL AND channel IS NOT NULL
GROUP BY channel
"""


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct customers per calendar day."""
    return aggregates.approx_distinct_daily(tables.transactions(spark, data_dir))


def left_join_zero_fill(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every known customer with the 30-day features; zeros for inactive ones."""
    from featurewright.operators import joins
    agg = aggregates.customer_agg_30d(cleaning.cleaned_measures(tables.transactions(spark, data_dir)), as_of)
    return joins.left_join_zero_fill(tables.profiles(spark, data_dir).select("customer_id"), agg, "customer_id")


LEFT_JOIN_ZERO_FILL_SQL = f"""
SELECT p.customer_id, coalesce(a.avg_tx_amount_30d, 0.0) AS avg_tx_amount_30d,
       coalesce(a.tx_count_30d, 0) AS tx_count_30d, coalesce(a.high_value_tx_count_30d, 0) AS high_value_tx_count_30d
FROM customer_profiles p LEFT JOIN ({CUSTOMER_AGG_30D_SQL}) a ON p.customer_id = a.customer_id
"""


def median_split_label(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """'High Value' for customers strictly above the median 30-day average, else 'Low Value'."""
    agg = aggregates.customer_agg_30d(cleaning.cleaned_measures(tables.transactions(spark, data_dir)), as_of)
    agg = agg.where(F.col("customer_id").isNotNull()).select("customer_id", "avg_tx_amount_30d")
    return transforms.median_split_label(agg, "avg_tx_amount_30d", "high_value_customer")


MEDIAN_SPLIT_LABEL_SQL = f"""
WITH a AS (SELECT customer_id, avg(amount_filled) AS avg_tx_amount_30d
           FROM ({_CLEANED_SQL}) WHERE {_WINDOW_SQL} AND customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, avg_tx_amount_30d,
       CASE WHEN avg_tx_amount_30d > (SELECT median(avg_tx_amount_30d) FROM a) THEN 'High Value' ELSE 'Low Value' END
         AS high_value_customer
FROM a
"""



def ingest_batch(store: FeatureStore, rows: DataFrame, batch_id: str) -> int:
    """Validate payloads, write good rows to the raw table and bad ones to quarantine.

    The batch lands as one ``batch_id`` partition of each table, so re-running
    a batch replaces it.  Returns the number of rows appended to the raw table,
    observed during the write, and records (batch_id, appended, quarantined)
    in the store's ``ingest_report`` table.
    """
    from pyspark.sql import Observation
    from featurewright.sources.store import QUARANTINE, RAW
    tagged = cleaning.tag_payload_validity(rows)
    good, bad = Observation("good"), Observation("bad")
    store.write_raw_batch(cleaning.good_rows(tagged).observe(good, F.count(F.lit(1)).alias("n")), batch_id, RAW)
    store.write_raw_batch(cleaning.bad_rows(tagged).observe(bad, F.count(F.lit(1)).alias("n")), batch_id, QUARANTINE)
    appended = int(good.get["n"])
    _report(store, batch_id, appended, int(bad.get["n"]))
    return appended


def _report(store: FeatureStore, batch_id: str, appended: int, quarantined: int) -> None:
    report = store.spark.createDataFrame([(str(batch_id), appended, quarantined)],
                                         "batch_id string, appended bigint, quarantined bigint")
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(store.path("ingest_report")))


def ingest_transactions(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                        batch_id: str = "initial") -> DataFrame:
    """Read raw transactions with the declared schema and ingest them as one batch.

    Returns the raw table; the appended row count is in ``ingest_report``.
    """
    from featurewright.sources.store import RAW
    store = FeatureStore(spark, store_dir) if store_dir else FeatureStore.fresh(spark)
    ingest_batch(store, tables.transactions(spark, data_dir), batch_id)
    return store.raw(RAW)


INGEST_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_ts, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       channel, metadata, loaded_at
FROM customer_transactions WHERE metadata IS NULL OR json_valid(metadata)
"""


def append_new(store: FeatureStore, batch: DataFrame, batch_id: str) -> DataFrame:
    """Append the first-arrived row of each transaction id that no other batch holds; returns these rows.

    Re-running a batch writes the same rows again in their place.  The number
    of appended rows goes to the ``ingest_report`` table.
    """
    from pyspark.sql import Observation
    from featurewright.sources.store import RAW, RAW_COLUMNS
    rest = [c for c in RAW_COLUMNS if c not in ("transaction_id", "loaded_at")]
    first = (batch.groupBy("transaction_id").agg(F.min(F.struct("loaded_at", *rest)).alias("row"))
             .select("transaction_id", "row.*").select(RAW_COLUMNS))
    held = store.raw(RAW, without_batch=batch_id).select("transaction_id")
    count = Observation("appended")
    store.write_raw_batch(first.join(held, "transaction_id", "left_anti").observe(count, F.count(F.lit(1)).alias("n")), batch_id)
    _report(store, batch_id, int(count.get["n"]), 0)
    return store.batch(RAW, batch_id)


def append_new_transactions(spark: SparkSession, data_dir: str, since: str = "2025-10-01 00:00:00",
                            store_dir: str | None = None) -> DataFrame:
    """Append what arrived from ``since`` on, without transactions that the raw table already holds."""
    from featurewright.sources.store import RAW
    store = FeatureStore(spark, store_dir) if store_dir else FeatureStore.fresh(spark)
    raw = tables.transactions(spark, data_dir)
    arriving = F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")
    if not store.has_batch(RAW, "initial"):
        store.write_raw_batch(raw.where(~arriving), "initial")
    return append_new(store, raw.where(arriving), f"since {since}")


APPEND_NEW_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_ts, amount, channel, metadata, loaded_at
FROM customer_transactions
WHERE loaded_at >= TIMESTAMP '2025-10-01' AND transaction_id NOT IN (
  SELECT transaction_id FROM customer_transactions WHERE loaded_at < TIMESTAMP '2025-10-01')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) = 1
"""


def upsert_transactions(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge re-sent and corrected rows: the last-arrived version of each transaction id.

    The merge is written as the current table; re-running on it changes nothing.
    """
    from featurewright.operators.latest import last_arrived
    store = FeatureStore(spark, store_dir) if store_dir else FeatureStore.fresh(spark)
    merged = last_arrived(tables.transactions(spark, data_dir))
    merged.write.mode("overwrite").parquet(store.path("transactions_current"))
    return store.read("transactions_current")


UPSERT_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_ts, amount, channel, metadata, loaded_at
FROM customer_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
"""


def rolling_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction, the customer's amount sum and count over the trailing 7 and 30 days."""
    from featurewright.operators.sequence import trailing_time_sums
    rows = (cleaning.clean_transactions(tables.transactions(spark, data_dir))
            .where(F.col("customer_id").isNotNull())
            .select("transaction_id", "customer_id", "transaction_ts", "amount_filled"))
    return trailing_time_sums(rows, "customer_id", "transaction_ts", "amount_filled", [7, 30])


ROLLING_TIME_WINDOW_SQL = """
WITH c AS (SELECT transaction_id, customer_id, transaction_ts,
                  CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount_filled
           FROM customer_transactions WHERE transaction_ts IS NOT NULL AND customer_id IS NOT NULL)
SELECT transaction_id, customer_id, transaction_ts, amount_filled,
       sum(amount_filled) OVER w7 AS sum_7d, count(*) OVER w7 AS cnt_7d,
       sum(amount_filled) OVER w30 AS sum_30d, count(*) OVER w30 AS cnt_30d
FROM c
WINDOW w7 AS (PARTITION BY customer_id ORDER BY transaction_ts RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY customer_id ORDER BY transaction_ts RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW)
"""


STREAM_WINDOW_FEATURES_SQL = """
WITH c AS (SELECT customer_id, transaction_ts,
                  CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS a,
                  CASE WHEN amount >= 100 AND NOT isnan(amount) THEN 1 ELSE 0 END AS f
           FROM customer_transactions WHERE transaction_ts IS NOT NULL AND customer_id IS NOT NULL),
     s AS (SELECT customer_id, CAST(transaction_ts AS DATE) - CAST(i AS INTEGER) AS start, a, f
           FROM c, range(0, 30) AS r(i))
SELECT customer_id, CAST(start AS TIMESTAMP) AS window_start, CAST(start AS TIMESTAMP) + INTERVAL 30 DAY AS window_end,
       avg(a) AS avg_tx_amount_30d, count(*) AS tx_count_30d, CAST(sum(f) AS BIGINT) AS high_value_tx_count_30d
FROM s GROUP BY customer_id, start
"""
