"""Jobs over the sales star (purchases, customers, products): aggregates,
ordered per-customer windows, encodings and whole-table scalings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.operators import aggregates, joins, metrics, ranking, sequence, transforms
from featurewright.schemas import PRODUCT_CATEGORIES
from featurewright.sources import tables

AS_OF_DATE = "2025-10-01"
ORDER = ["purchase_date", "purchase_id"]


def filter_project(spark: SparkSession, data_dir: str, since: str = "2025-07-01", min_amount: float = 100.0) -> DataFrame:
    """Recent large purchases: date and amount conditions pushed to the scan."""
    p = tables.purchases(spark, data_dir)
    return (p.where((F.col("purchase_date") >= F.lit(since).cast("date")) & (F.col("sale_amount") > F.lit(min_amount)))
            .select("purchase_id", "customer_id", "product_id", "purchase_date", "sale_amount"))


FILTER_PROJECT_SQL = """
SELECT purchase_id, customer_id, product_id, purchase_date, sale_amount FROM purchases
WHERE purchase_date >= DATE '2025-07-01' AND sale_amount > 100
"""


def star_join(spark: SparkSession, data_dir: str, since: str = "2025-06-01") -> DataFrame:
    """Purchases with customer and product attributes from ``since`` on, newest first."""
    facts = tables.purchases(spark, data_dir).select("purchase_id", "customer_id", "product_id", "purchase_date",
                                                     "sale_amount")
    customers = tables.profiles(spark, data_dir).select("customer_id", "customer_segment", "age", "city")
    products = tables.products(spark, data_dir).select("product_id", "product_name", "category")
    return (joins.star_join(facts, customers, products, since)
            .select("purchase_id", "customer_id", "purchase_date", "sale_amount", "customer_segment", "age", "city",
                    "product_name", "category")
            .orderBy(F.col("purchase_date").desc(), F.col("purchase_id").asc()))


STAR_JOIN_SQL = """
SELECT s.purchase_id, s.customer_id, s.purchase_date, s.sale_amount, c.customer_segment, c.age, c.city,
       p.product_name, p.category
FROM purchases s JOIN customer_profiles c ON s.customer_id = c.customer_id
JOIN products p ON s.product_id = p.product_id
WHERE s.purchase_date >= DATE '2025-06-01'
ORDER BY s.purchase_date DESC, s.purchase_id
"""


def daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count and amount statistics per day, newest first."""
    return aggregates.daily_aggregates(tables.purchases(spark, data_dir))


DAILY_AGGREGATES_SQL = """
SELECT purchase_date, count(*) AS purchase_count, sum(sale_amount) AS total_amount, avg(sale_amount) AS avg_amount,
       max(sale_amount) AS max_amount, min(sale_amount) AS min_amount
FROM purchases GROUP BY purchase_date ORDER BY purchase_date DESC
"""


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime purchase count, total spent and days from first to last purchase."""
    return aggregates.customer_lifetime(tables.purchases(spark, data_dir))


CUSTOMER_LIFETIME_SQL = """
SELECT customer_id, count(*) AS total_purchases, sum(sale_amount) AS total_spent,
       CAST(max(purchase_date) - min(purchase_date) AS INTEGER) AS customer_lifetime_days
FROM purchases GROUP BY customer_id
"""


def customer_recency(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Count, total, average and days since the last purchase as of a date."""
    return aggregates.customer_recency(tables.purchases(spark, data_dir), as_of)


CUSTOMER_RECENCY_SQL = """
SELECT customer_id, count(*) AS total_purchases, sum(sale_amount) AS total_spent, avg(sale_amount) AS avg_purchase_amount,
       CAST(DATE '2025-10-01' - max(purchase_date) AS INTEGER) AS days_since_last_purchase
FROM purchases WHERE purchase_date <= DATE '2025-10-01' GROUP BY customer_id
"""


def category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and spend per product category for every customer."""
    return aggregates.category_features(tables.purchases(spark, data_dir), PRODUCT_CATEGORIES)


CATEGORY_FEATURES_SQL = (
    "SELECT customer_id, "
    + ", ".join(f"count(*) FILTER (WHERE category = '{c}') AS n_{c}" for c in PRODUCT_CATEGORIES) + ", "
    + ", ".join(f"coalesce(sum(sale_amount) FILTER (WHERE category = '{c}'), 0.0) AS spend_{c}" for c in PRODUCT_CATEGORIES)
    + " FROM purchases GROUP BY customer_id")


def purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution profile of each customer's purchase amounts."""
    return aggregates.purchase_profile(tables.purchases(spark, data_dir))


PURCHASE_PROFILE_SQL = """
SELECT customer_id, min(sale_amount) AS min_amount, max(sale_amount) AS max_amount,
       median(sale_amount) AS median_amount, stddev_samp(sale_amount) AS std_amount,
       min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date
FROM purchases GROUP BY customer_id
"""


def _purchase_rows(spark, data_dir):
    return tables.purchases(spark, data_dir).select("purchase_id", "customer_id", "purchase_date", "sale_amount")


def rolling_avg_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount over each purchase and the customer's six preceding purchases."""
    return sequence.rolling_rows(_purchase_rows(spark, data_dir), "customer_id", ORDER, 6,
                                 {"rolling_avg_7": F.avg("sale_amount")})


_W = "PARTITION BY customer_id ORDER BY purchase_date, purchase_id"
ROLLING_AVG_ROWS_SQL = f"""
SELECT purchase_id, customer_id, purchase_date, sale_amount,
       avg(sale_amount) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_7
FROM purchases
"""


def rolling_sum_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and row count over each purchase and the customer's 29 preceding purchases."""
    return sequence.rolling_rows(_purchase_rows(spark, data_dir), "customer_id", ORDER, 29,
                                 {"rolling_sum_30": F.sum("sale_amount"), "rolling_count_30": F.count(F.lit(1))})


ROLLING_SUM_ROWS_SQL = f"""
SELECT purchase_id, customer_id, purchase_date, sale_amount,
       sum(sale_amount) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_sum_30,
       count(*) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_count_30
FROM purchases
"""


def cumulative_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each customer's purchase amounts."""
    return sequence.running_total(_purchase_rows(spark, data_dir), "customer_id", ORDER,
                                  "sale_amount", "running_total")


CUMULATIVE_SUM_SQL = f"""
SELECT purchase_id, customer_id, purchase_date, sale_amount,
       sum(sale_amount) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM purchases
"""


def lag_days_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous purchase date of the customer and the gap in days."""
    rows = sequence.previous_value(_purchase_rows(spark, data_dir), "customer_id", ORDER, "prev_purchase_date")
    return rows.withColumn("days_since_prev", F.datediff("purchase_date", "prev_purchase_date"))


LAG_DAYS_SINCE_SQL = f"""
SELECT purchase_id, customer_id, purchase_date, sale_amount,
       lag(purchase_date) OVER ({_W}) AS prev_purchase_date,
       CAST(purchase_date - lag(purchase_date) OVER ({_W}) AS INTEGER) AS days_since_prev
FROM purchases
"""


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest known amount before and after each purchase of the customer."""
    return sequence.fill_forward_backward(_purchase_rows(spark, data_dir), "customer_id", ORDER,
                                          "sale_amount", "amount_ffill", "amount_bfill")


FILL_FORWARD_BACKWARD_SQL = f"""
SELECT purchase_id, customer_id, purchase_date, sale_amount,
       last(sale_amount IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS amount_ffill,
       first(sale_amount IGNORE NULLS) OVER ({_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS amount_bfill
FROM purchases
"""


def dense_rank_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based code of each purchase's category in sorted category order."""
    p = tables.purchases(spark, data_dir).select("purchase_id", "category")
    codes = ranking.dense_codes(p, "category", "category_code")
    return (joins.join_lookup(p, codes, "category")
            .select("purchase_id", "category", F.col("category_code").cast("int").alias("category_code")))


DENSE_RANK_ENCODE_SQL = """
SELECT purchase_id, category,
       CAST(CASE WHEN category IS NOT NULL THEN
         (SELECT count(DISTINCT c2.category) FROM purchases c2 WHERE c2.category < p.category) END AS INTEGER) AS category_code
FROM purchases p
"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts scaled to 0..1 with the table's minimum and maximum."""
    p = tables.purchases(spark, data_dir).select("purchase_id", "sale_amount")
    lo, hi = transforms.minmax_bounds(p, "sale_amount")
    return p.withColumn("amount_minmax", transforms.minmax("sale_amount", lo, hi))


MINMAX_SCALE_SQL = """
SELECT purchase_id, sale_amount,
       (sale_amount - (SELECT min(sale_amount) FROM purchases))
       / nullif((SELECT max(sale_amount) FROM purchases) - (SELECT min(sale_amount) FROM purchases), 0) AS amount_minmax
FROM purchases
"""


def zscore_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table z-score of amounts with the sample standard deviation."""
    p = tables.purchases(spark, data_dir).select("purchase_id", "sale_amount")
    stats = transforms.fit_scaler(p, ["sale_amount"], ddof=1)
    return p.withColumn("amount_z", transforms.zscore_sample("sale_amount", stats))


ZSCORE_SQL_SQL = """
SELECT purchase_id, sale_amount,
       (sale_amount - (SELECT avg(sale_amount) FROM purchases)) / nullif((SELECT stddev_samp(sale_amount) FROM purchases), 0)
         AS amount_z
FROM purchases
"""


def bin_equal_width(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Amounts in ten equal-width bins between the minimum and maximum."""
    p = tables.purchases(spark, data_dir).select("purchase_id", "sale_amount")
    lo, hi = transforms.minmax_bounds(p, "sale_amount")
    return p.withColumn("amount_bin", transforms.equal_width_bin("sale_amount", lo, hi, n))


BIN_EQUAL_WIDTH_SQL = """
WITH b AS (SELECT min(sale_amount) AS lo, max(sale_amount) AS hi FROM purchases)
SELECT purchase_id, sale_amount,
       CAST(CASE WHEN sale_amount IS NULL THEN NULL WHEN hi = lo THEN 1
                 ELSE least(floor((sale_amount - lo) / ((hi - lo) / 10)) + 1, 10) END AS INTEGER) AS amount_bin
FROM purchases, b
"""


def bin_equal_frequency(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Amounts in four exact quantile bins; equal amounts share a bin."""
    p = tables.purchases(spark, data_dir).select("purchase_id", "sale_amount")
    edges = transforms.quantile_edges(p, "sale_amount", n)
    return p.withColumn("amount_quartile", transforms.edge_bin("sale_amount", edges))


BIN_EQUAL_FREQUENCY_SQL = """
WITH q AS (SELECT quantile_cont(sale_amount, [0.25, 0.5, 0.75]) AS e FROM purchases)
SELECT purchase_id, sale_amount,
       CAST(CASE WHEN sale_amount IS NULL THEN NULL
                 ELSE 1 + (e[1] <= sale_amount)::INT + (e[2] <= sale_amount)::INT + (e[3] <= sale_amount)::INT END
            AS INTEGER) AS amount_quartile
FROM purchases, q
"""


def regression_metrics(spark: SparkSession, data_dir: str, cutoff: str = AS_OF_DATE) -> DataFrame:
    """RMSE and R squared per split of amounts against quantity times list price."""
    p = tables.purchases(spark, data_dir).select("product_id", "purchase_date", "sale_amount", "quantity")
    prices = tables.products(spark, data_dir).select("product_id", "list_price")
    rows = (p.join(prices, "product_id")
            .where(F.col("sale_amount").isNotNull() & F.col("quantity").isNotNull() & F.col("list_price").isNotNull())
            .select(F.col("sale_amount").alias("y"), (F.col("quantity") * F.col("list_price")).alias("p"),
                    F.when(F.col("purchase_date") < F.lit(cutoff).cast("date"), "train").otherwise("test").alias("split")))
    return metrics.regression_metrics(rows, "y", "p", "split")


REGRESSION_METRICS_SQL = """
WITH r AS (SELECT s.sale_amount AS y, s.quantity * p.list_price AS p,
                  CASE WHEN s.purchase_date < DATE '2025-10-01' THEN 'train' ELSE 'test' END AS split
           FROM purchases s JOIN products p ON s.product_id = p.product_id
           WHERE s.sale_amount IS NOT NULL AND s.quantity IS NOT NULL AND p.list_price IS NOT NULL)
SELECT split, count(*) AS n_rows, sqrt(avg((y - p) * (y - p))) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM r GROUP BY split
"""
