"""Read the store's input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurewright.schemas import TABLE_SCHEMAS
from featurewright.session import REPEATED_KEYS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema.

    Supplying the schema skips inference and fails fast on a drifted file;
    Parquet projection and filter pushdown still apply to later selects.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def transactions(spark, data_dir):
    """Raw transactions; the session then accepts repeated keys in their payloads."""
    spark.conf.set(REPEATED_KEYS, "true")
    return read_table(spark, data_dir, "customer_transactions")


def profiles(spark, data_dir):
    return read_table(spark, data_dir, "customer_profiles")


def products(spark, data_dir):
    return read_table(spark, data_dir, "products")


def purchases(spark, data_dir):
    return read_table(spark, data_dir, "purchases")


def feature_log(spark, data_dir):
    return read_table(spark, data_dir, "feature_log")


def snapshots(spark, data_dir):
    return read_table(spark, data_dir, "customer_feature_snapshots")


def training_spine(spark, data_dir):
    return read_table(spark, data_dir, "training_spine")
