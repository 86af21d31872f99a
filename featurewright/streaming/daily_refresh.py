"""Refresh features once for each day of arrivals, from daily sums.

Every batch adds its good rows to the raw table, and their sums per customer,
calendar day and day of arrival to a small table beside it.  A day of arrivals
is complete when a row of a later day arrives, or when :func:`close` says so.
Then the 30-day features of the customers it touched are added up from daily
sums; raw rows are read only for the first and the last day of the window,
which it covers in part.

All that a batch or a day writes has a partition of its own and is replaced by
a rerun, so neither the size of batches nor a restart changes the result.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from featurewright import session as S
from featurewright.functions.values import fill_zero, ntz, threshold_flag
from featurewright.operators import cleaning, featurelog
from featurewright.schemas import AGG_30D_FEATURES, FEATURE_LOG
from featurewright.sources.store import LOG_COLUMNS, QUARANTINE, RAW, FeatureStore
from featurewright.streaming.jobs import _run

DAILY, ARRIVALS, LOG = "daily_sums", "arrivals", "feature_store_by_arrival"
DAYS = 30
_SUMS = "customer_id string, day date, arrived date, s double, n long, h long, last timestamp_ntz, batch_id long"
_ARRIVED = "arrived date, last timestamp_ntz, batch_id long"


def _measures() -> list[Column]:
    return [fill_zero("amount").alias("s"), F.lit(1).cast("long").alias("n"), threshold_flag("amount").cast("long").alias("h")]


def _within(days: list[date]) -> Column:
    """A condition on ``transaction_ts`` that only files with rows of these days can meet."""
    spans = []
    for day in sorted(days):
        if spans and day <= spans[-1][1]:
            spans[-1][1] = day + timedelta(days=1)
        else:
            spans.append([day, day + timedelta(days=1)])
    ts = F.col("transaction_ts")
    return reduce(or_, [(ts >= ntz(start)) & (ts < ntz(end)) for start, end in spans])


def _arrivals(store: FeatureStore) -> list[tuple[date, datetime, int]]:
    """Day, greatest arrival time and batch: one row for each day that a batch holds."""
    return [tuple(row) for row in store.read(ARRIVALS, _ARRIVED).select("arrived", "last", "batch_id").collect()]


def refresh_days(store: FeatureStore, days: dict[date, datetime]) -> None:
    """Compute the features of all customers touched on each day, as of its last arrival; replaces earlier results of these days."""
    moments = F.broadcast(store.spark.createDataFrame(sorted(days.items()), "refresh_day date, as_of timestamp_ntz"))
    daily = store.read(DAILY, _SUMS).where(F.col("customer_id").isNotNull())
    touched = daily.select("customer_id", F.col("arrived").alias("refresh_day")).where(F.col("refresh_day").isin(list(days))).distinct()

    first, last = min(days) - timedelta(days=DAYS), max(days)
    whole = (daily.where(F.col("day").between(first, last))
             .withColumn("refresh_day", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", DAYS - 1)))).join(moments, "refresh_day"))
    edges = [day - timedelta(days=back) for day in days for back in (0, DAYS)]
    raw = (store.raw().where(F.col("customer_id").isNotNull() & _within(edges))
           .select("customer_id", "transaction_ts", F.to_date("transaction_ts").alias("day"), F.to_date("loaded_at").alias("arrived"), *_measures()))
    partly = (raw.withColumn("refresh_day", F.explode(F.array("day", F.date_add("day", DAYS)))).join(moments, "refresh_day")
              .where(F.col("transaction_ts").between(F.col("as_of") - F.make_dt_interval(F.lit(DAYS)), F.col("as_of"))))
    columns = ["customer_id", "refresh_day", "as_of", "arrived", "s", "n", "h"]
    totals = (whole.select(columns).union(partly.select(columns)).where(F.col("arrived") <= F.col("refresh_day"))
              .groupBy("customer_id", "refresh_day", "as_of").agg(F.sum("s").alias("s"), F.sum("n").alias("n"), F.sum("h").alias("h"))
              .join(touched, ["customer_id", "refresh_day"], "left_semi"))
    values = dict(zip(AGG_30D_FEATURES, (F.col("s") / F.col("n"), F.col("n"), F.col("h"))))
    long = (totals.select("customer_id", "refresh_day", "as_of", *[value.cast("double").alias(name) for name, value in values.items()])
            .unpivot(["customer_id", "refresh_day", "as_of"], AGG_30D_FEATURES, "feature_name", "feature_value"))
    rows = featurelog.log_rows(long.withColumnsRenamed({"customer_id": "entity_id", "as_of": "feature_ts"}), S.write_time(), "sql_agg_30d", ["refresh_day"])
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("refresh_day").parquet(store.path(LOG))


def start(stream: DataFrame, store: FeatureStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest a stream of transactions in order of arrival and refresh each day of arrivals once it is complete."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = cleaning.tag_payload_validity(batch).persist()
        store.write_batch(cleaning.good_rows(tagged), RAW, batch_id)
        store.write_batch(cleaning.bad_rows(tagged), QUARANTINE, batch_id)
        tagged.unpersist()
        sums = (store.batch(RAW, batch_id).select("customer_id", F.to_date("transaction_ts").alias("day"), F.to_date("loaded_at").alias("arrived"), "loaded_at", *_measures())
                .groupBy("customer_id", "day", "arrived")
                .agg(F.sum("s").alias("s"), F.sum("n").alias("n"), F.sum("h").alias("h"), F.max("loaded_at").alias("last")))
        store.write_batch(sums, DAILY, batch_id)
        store.write_batch(store.batch(DAILY, batch_id).groupBy("arrived").agg(F.max("last").alias("last")), ARRIVALS, batch_id)
        arrivals = _arrivals(store)
        if arrivals:
            newest = max(day for day, _, _ in arrivals)
            open_before = max((day for day, _, of in arrivals if of < batch_id), default=None)
            due = ({day for day, _, of in arrivals if of == batch_id} | {open_before}) - {newest, None}
            if due:
                refresh_days(store, {day: max(last for of, last, _ in arrivals if of == day) for day in due})

    return _run(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


def close(store: FeatureStore) -> None:
    """Refresh the newest day of arrivals as it stands; later rows of that day will replace the result."""
    arrivals = _arrivals(store)
    if arrivals:
        newest = max(day for day, _, _ in arrivals)
        refresh_days(store, {newest: max(last for day, last, _ in arrivals if day == newest)})


def refreshed(store: FeatureStore) -> DataFrame:
    """The log rows of all refreshes."""
    return store.read(LOG, T.StructType([*FEATURE_LOG.fields, T.StructField("refresh_day", T.DateType())])).select(LOG_COLUMNS)


#: What the refreshes append, apart from ``created_at``.
REFRESH_BY_ARRIVAL_DAY_SQL = """
WITH good AS (SELECT *, CAST(loaded_at AS DATE) AS arrived, CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS a
              FROM customer_transactions WHERE metadata IS NULL OR json_valid(metadata)),
     days AS (SELECT arrived, max(loaded_at) AS as_of FROM good GROUP BY arrived),
     touched AS (SELECT DISTINCT customer_id, as_of FROM good JOIN days USING (arrived)),
     features AS (SELECT t.customer_id, t.as_of, avg(a) AS avg_tx_amount_30d, CAST(count(*) AS DOUBLE) AS tx_count_30d,
                         CAST(count(*) FILTER (WHERE a >= 100) AS DOUBLE) AS high_value_tx_count_30d
                  FROM touched t JOIN good g ON g.customer_id = t.customer_id AND g.loaded_at <= t.as_of
                                            AND g.transaction_ts >= t.as_of - INTERVAL 30 DAY AND g.transaction_ts <= t.as_of
                  GROUP BY t.customer_id, t.as_of)
SELECT customer_id || CASE feature_name WHEN 'avg_tx_amount_30d' THEN '_avg_tx_30d' ELSE '_' || feature_name END AS feature_id,
       customer_id AS entity_id, feature_name, feature_value, as_of AS feature_ts, 'sql_agg_30d' AS source
FROM features UNPIVOT (feature_value FOR feature_name IN (avg_tx_amount_30d, tx_count_30d, high_value_tx_count_30d))
"""
