"""Validation and cleaning of raw transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.functions import json_fields, temporal
from featurewright.functions.values import fill_zero, in_trailing_window, nan_to_null, threshold_flag
from featurewright.schemas import RAW_TRANSACTIONS

RAW_COLUMNS = [f.name for f in RAW_TRANSACTIONS.fields]
NO_PROMO = "NO_PROMO"


def conform_raw(df: DataFrame) -> DataFrame:
    """Cast any input to the raw transaction schema, in declared column order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_TRANSACTIONS.fields])


def tag_payload_validity(raw: DataFrame, payload: str = "metadata", flag: str = "payload_ok") -> DataFrame:
    """Add a boolean column: false only for non-NULL, malformed JSON text."""
    return raw.withColumn(flag, json_fields.is_valid_json(payload))


def good_rows(tagged: DataFrame, flag: str = "payload_ok") -> DataFrame:
    """Rows fit for the raw table; a NaN amount is stored as NULL."""
    return (tagged.where(F.col(flag))
            .withColumn("amount", nan_to_null("amount"))
            .select(RAW_COLUMNS))


def bad_rows(tagged: DataFrame, flag: str = "payload_ok") -> DataFrame:
    """Rows for the quarantine table, unchanged."""
    return tagged.where(~F.col(flag)).select(RAW_COLUMNS)


def clean_transactions(raw: DataFrame, high_value_threshold: float = 100.0) -> DataFrame:
    """Drop rows without a time and derive the five cleaned columns.

    promo_code is the JSON string at ``promo`` or 'NO_PROMO'; tx_date is the
    calendar date; day_of_week runs Sunday = 1 .. Saturday = 7; amount_filled
    treats NULL and NaN as 0.0; high_value_flag marks amounts of at least the
    threshold.  Copies are kept.
    """
    return (raw.where(F.col("transaction_ts").isNotNull())
            .select(*RAW_COLUMNS,
                    F.coalesce(json_fields.string_field("metadata", "promo"), F.lit(NO_PROMO)).alias("promo_code"),
                    F.to_date("transaction_ts").alias("tx_date"),
                    temporal.day_of_week("transaction_ts").alias("day_of_week"),
                    fill_zero("amount").alias("amount_filled"),
                    threshold_flag("amount", high_value_threshold).alias("high_value_flag")))


def cleaned_measures(raw: DataFrame, high_value_threshold: float = 100.0) -> DataFrame:
    """The narrow cleaned projection aggregates need (customer, time, amount, flag).

    Skips the JSON parsing of :func:`clean_transactions`, so column pruning
    keeps the payload out of the scan.
    """
    return (raw.where(F.col("transaction_ts").isNotNull())
            .select("customer_id", "transaction_ts",
                    fill_zero("amount").alias("amount_filled"),
                    threshold_flag("amount", high_value_threshold).alias("high_value_flag")))


def extract_promo(raw: DataFrame) -> DataFrame:
    """transaction_id, customer_id, amount (NaN as NULL) and the promo string."""
    return raw.select("transaction_id", "customer_id", nan_to_null("amount").alias("amount"),
                      json_fields.string_field("metadata", "promo").alias("promo_code"))


def extract_recent(raw: DataFrame, as_of: str | datetime, days: int = 30) -> DataFrame:
    """Rows of the trailing window with promo and item list, newest first."""
    return (raw.where(in_trailing_window("transaction_ts", as_of, days))
            .select("transaction_id", "customer_id", "transaction_ts",
                    nan_to_null("amount").alias("amount"), "channel",
                    json_fields.string_field("metadata", "promo").alias("promo"),
                    json_fields.items_field("metadata").alias("items"))
            .orderBy(F.col("transaction_ts").desc()))
