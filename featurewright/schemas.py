"""Declared schemas of the store's tables and the standard feature names."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_ts", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CLEANED_TRANSACTIONS = T.StructType(RAW_TRANSACTIONS.fields + [
    T.StructField("promo_code", T.StringType()),
    T.StructField("tx_date", T.DateType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("amount_filled", T.DoubleType()),
    T.StructField("high_value_flag", T.IntegerType()),
])

CUSTOMER_PROFILES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("profile", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
])

PURCHASES = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("sale_amount", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

FEATURE_LOG = T.StructType([
    T.StructField("feature_id", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("feature_value", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("feature_ts", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
])

WIDE_SNAPSHOTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("feature_timestamp", T.TimestampNTZType()),
    T.StructField("total_purchases", T.IntegerType()),
    T.StructField("total_spent", T.DecimalType(10, 2)),
    T.StructField("avg_purchase_amount", T.DecimalType(10, 2)),
    T.StructField("days_since_last_purchase", T.IntegerType()),
    T.StructField("feature_version", T.IntegerType()),
])

#: Snapshots as the store writes them: totals are wide enough for any sum.
STORED_SNAPSHOTS = T.StructType([T.StructField(f.name, T.DecimalType(18, 2)) if f.name == "total_spent" else f for f in WIDE_SNAPSHOTS.fields])

TRAINING_SPINE = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("as_of_ts", T.TimestampNTZType()),
    T.StructField("label_value", T.DoubleType()),
    T.StructField("label_class", T.StringType()),
])

TABLE_SCHEMAS = {
    "customer_transactions": RAW_TRANSACTIONS,
    "customer_profiles": CUSTOMER_PROFILES,
    "products": PRODUCTS,
    "purchases": PURCHASES,
    "feature_log": FEATURE_LOG,
    "customer_feature_snapshots": WIDE_SNAPSHOTS,
    "training_spine": TRAINING_SPINE,
}

# The eight standard feature names the store serves, in matrix column order.
FEATURE_NAMES = [
    "avg_tx_amount_30d",
    "tx_count_30d",
    "high_value_tx_count_30d",
    "sum_tx_amount_30d",
    "days_since_last_purchase",
    "promo_share_30d",
    "avg_basket_qty_30d",
    "total_spent_365d",
]

# The three features the 30-day transaction aggregate produces.
AGG_30D_FEATURES = ["avg_tx_amount_30d", "tx_count_30d", "high_value_tx_count_30d"]

# feature_id is the entity id plus a suffix; the average's suffix is shortened.
FEATURE_ID_SUFFIX = {"avg_tx_amount_30d": "_avg_tx_30d"}


def feature_id_suffix(name: str) -> str:
    return FEATURE_ID_SUFFIX.get(name, "_" + name)


# Product categories of the sales star, as stored (lower case).
PRODUCT_CATEGORIES = ["electronics", "grocery", "apparel", "home", "beauty", "toys", "sports", "books"]

# Sales channels, in one-hot column order.
CHANNELS = ["web", "app", "pos"]
