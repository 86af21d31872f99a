"""Per-entity and per-day aggregations.

All but the purchase profile are single hash aggregations: Spark computes partial aggregates
before the shuffle, so a customer holding a large share of the rows sends one
partial row per map task instead of all its rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.values import date_lit, in_trailing_window
from featurewright.operators import sequence


def customer_agg_30d(measures: DataFrame, as_of: str | datetime, days: int = 30,
                     key: str = "customer_id", include_future: bool = False) -> DataFrame:
    """Average filled amount, row count and high-value count per customer.

    ``measures`` holds cleaned rows (see ``cleaning.cleaned_measures``).  The
    window is ``as_of - days <= transaction_ts <= as_of``; a NULL key forms its
    own group, and customers without rows in the window get no row.
    """
    return (measures.where(in_trailing_window("transaction_ts", as_of, days, include_future))
            .groupBy(key)
            .agg(F.avg("amount_filled").alias("avg_tx_amount_30d"),
                 F.count(F.lit(1)).alias("tx_count_30d"),
                 F.sum("high_value_flag").cast("long").alias("high_value_tx_count_30d")))


def trailing_sum(measures: DataFrame, as_of: str | datetime, days: int = 30,
                 key: str = "customer_id") -> DataFrame:
    """Sum of filled amounts per customer over the trailing window."""
    return (measures.where(in_trailing_window("transaction_ts", as_of, days))
            .groupBy(key)
            .agg(F.sum("amount_filled").alias("sum_tx_amount_30d")))


def daily_aggregates(sales: DataFrame, date_col: str = "purchase_date", amount: str = "sale_amount") -> DataFrame:
    """Count, sum, average, max and min of amounts per calendar day, newest first."""
    return (sales.groupBy(F.to_date(date_col).alias(date_col))
            .agg(F.count(F.lit(1)).alias("purchase_count"),
                 F.sum(amount).alias("total_amount"),
                 F.avg(amount).alias("avg_amount"),
                 F.max(amount).alias("max_amount"),
                 F.min(amount).alias("min_amount"))
            .orderBy(F.col(date_col).desc()))


def customer_lifetime(sales: DataFrame, key: str = "customer_id", date_col: str = "purchase_date",
                      amount: str = "sale_amount") -> DataFrame:
    """Purchase count, total spent and days from the first to the last purchase."""
    return (sales.groupBy(key)
            .agg(F.count(F.lit(1)).alias("total_purchases"),
                 F.sum(amount).alias("total_spent"),
                 F.datediff(F.max(date_col), F.min(date_col)).alias("customer_lifetime_days")))


def customer_recency(sales: DataFrame, as_of: str | datetime, key: str = "customer_id",
                     date_col: str = "purchase_date", amount: str = "sale_amount") -> DataFrame:
    """Count, total, average amount and days since the last purchase, as of a date."""
    as_of_date = date_lit(as_of)
    return (sales.where(F.col(date_col) <= as_of_date)
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("total_purchases"),
                 F.sum(amount).alias("total_spent"),
                 F.avg(amount).alias("avg_purchase_amount"),
                 F.datediff(as_of_date, F.max(date_col)).alias("days_since_last_purchase")))


def category_features(sales: DataFrame, categories: list[str], key: str = "customer_id",
                      category: str = "category", amount: str = "sale_amount") -> DataFrame:
    """Purchases and spend per listed category (exact match), zeros when absent.

    Conditional aggregates instead of ``pivot`` keep it one aggregation with a
    fixed output schema and no extra job to discover values.
    """
    counts = [F.count_if(F.col(category) == F.lit(c)).alias(f"n_{c}") for c in categories]
    spend = [F.coalesce(F.sum(F.when(F.col(category) == F.lit(c), F.col(amount))), F.lit(0.0)).alias(f"spend_{c}")
             for c in categories]
    return sales.groupBy(key).agg(*counts, *spend)


def purchase_profile(sales: DataFrame, key: str = "customer_id", date_col: str = "purchase_date",
                     amount: str = "sale_amount", parts: int | None = None) -> DataFrame:
    """Min, max, exact median and sample deviation of amounts, first and last date.

    Equal amounts of a customer are counted first; the median is the amount
    whose running counts from both ends meet in the middle.  These come from
    a scan that spreads a customer with many amounts over several tasks.
    """
    counts = sales.where(F.col(amount).isNotNull()).groupBy(key, amount).agg(F.count(F.lit(1)).alias("_n"))
    ranked = sequence.scan(sequence.in_parts(counts, key, [amount], parts), key, [amount], {"_upto": (F.sum, F.col("_n"))})
    ranked = sequence.scan(ranked, key, [amount], {"_from": (F.sum, F.col("_n"))}, sequence.FROM)
    before, total = F.col("_upto") - F.col("_n"), F.col("_upto") + F.col("_from") - F.col("_n")

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_upto")) & (rank >= before), F.col(amount)))

    medians = ranked.groupBy(F.col(key).alias("_key")).agg(((at(F.floor((total - 1) / 2)) + at(F.floor(total / 2))) / 2).alias("median_amount"))
    spread = sales.groupBy(key).agg(F.min(amount).alias("min_amount"), F.max(amount).alias("max_amount"), F.stddev_samp(amount).alias("std_amount"),
                                    F.min(date_col).alias("first_purchase_date"), F.max(date_col).alias("last_purchase_date"))
    return spread.join(medians, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        key, "min_amount", "max_amount", "median_amount", "std_amount", "first_purchase_date", "last_purchase_date")


def approx_distinct_daily(df: DataFrame, ts: str = "transaction_ts", key: str = "customer_id",
                          rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct keys per calendar day (HyperLogLog++)."""
    return (df.where(F.col(ts).isNotNull() & F.col(key).isNotNull())
            .groupBy(F.to_date(ts).alias("tx_date"))
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 F.approx_count_distinct(key, rsd).alias("approx_customers")))


def daily_snapshots_30d(measures: DataFrame, as_of_days: list[date], days: int = 30,
                        key: str = "customer_id") -> DataFrame:
    """The three 30-day features at midnight of each listed day, in one pass.

    For a midnight ``A`` the window ``A - days <= ts <= A`` holds the whole
    days ``A - days .. A - 1`` plus rows stamped exactly at ``A``.  Rows are
    first reduced to one partial row per (customer, day) -- split into the
    whole day and its midnight instant -- and each partial row is then sent
    to the at most ``days`` snapshots it belongs to.  The fan-out is over
    pre-aggregated day rows, never raw rows, and the final grouping is again
    partial-aggregated, so a hot customer costs one row per day and snapshot.
    """
    if not as_of_days:
        return measures.sparkSession.createDataFrame(
            [], f"{key} string, as_of timestamp_ntz, avg_tx_amount_30d double, tx_count_30d bigint, "
                "high_value_tx_count_30d bigint")
    first, last = min(as_of_days), max(as_of_days)
    wanted = F.array(*[F.lit(d.isoformat()).cast("date") for d in sorted(set(as_of_days))])
    lo = datetime(first.year, first.month, first.day) - timedelta(days=days)
    hi = datetime(last.year, last.month, last.day)
    day = F.to_date("transaction_ts")
    at_midnight = F.col("transaction_ts") == F.col("day").cast("timestamp_ntz")
    per_day = (measures.where((F.col("transaction_ts") >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"))
                              & (F.col("transaction_ts") <= F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")))
               .withColumn("day", day)
               .groupBy(key, "day")
               .agg(F.sum("amount_filled").alias("s"), F.count(F.lit(1)).alias("n"),
                    F.sum("high_value_flag").alias("h"),
                    F.sum(F.when(at_midnight, F.col("amount_filled"))).alias("s0"),
                    F.count_if(at_midnight).alias("n0"),
                    F.sum(F.when(at_midnight, F.col("high_value_flag"))).alias("h0")))
    # whole day d counts for snapshots d+1 .. d+days; its midnight rows also for snapshot d
    targets = F.filter(F.sequence(F.date_add("day", 1), F.date_add("day", days)),
                       lambda a: F.array_contains(wanted, a))
    whole = per_day.select(key, F.explode(targets).alias("as_day"), "s", "n", "h")
    midnight = (per_day.where((F.col("n0") > 0) & F.array_contains(wanted, F.col("day")))
                .select(key, F.col("day").alias("as_day"), F.col("s0").alias("s"), F.col("n0").alias("n"),
                        F.col("h0").alias("h")))
    return (whole.unionByName(midnight)
            .groupBy(key, "as_day")
            .agg(F.sum("s").alias("s"), F.sum("n").alias("n"), F.sum("h").alias("h"))
            .select(key, F.col("as_day").cast("timestamp_ntz").alias("as_of"),
                    (F.col("s") / F.col("n")).alias("avg_tx_amount_30d"),
                    F.col("n").cast("long").alias("tx_count_30d"),
                    F.col("h").cast("long").alias("high_value_tx_count_30d")))
