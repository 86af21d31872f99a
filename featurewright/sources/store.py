"""On-disk layout of a feature store: plain Parquet folders under one location.

Tables
    customer_transactions  raw rows, partitioned by ``batch_id`` so that
                           re-running a batch replaces it instead of adding it
    quarantine             rows whose payload failed validation, same layout
    tx_cleaned             cleaned rows, partitioned like the raw rows
    feature_store          the long, append-only feature log, partitioned by
                           ``feature_date`` (date of ``feature_ts``) so that
                           point-in-time and recent reads prune partitions
    published_features     checked batches of the same log, each in a folder of
                           its own that readers see once it is complete
    feature_quarantine     the rows that such a check kept out, by batch
    customer_features      the wide snapshot table, partitioned by snapshot time
    audit                  object/row-count audits
Views (session temp views)
    customer_agg_30d, latest_features
"""

from __future__ import annotations

from datetime import datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright import session as S
from featurewright.operators import monitoring
from featurewright.schemas import CLEANED_TRANSACTIONS, FEATURE_LOG, FEATURE_NAMES, RAW_TRANSACTIONS, STORED_SNAPSHOTS

RAW = "customer_transactions"
QUARANTINE = "quarantine"
CLEANED = "tx_cleaned"
LOG = "feature_store"
PUBLISHED = "published_features"
KEPT_OUT = "feature_quarantine"
WIDE = "customer_features"
AUDIT = "audit"

LOG_COLUMNS = [f.name for f in FEATURE_LOG.fields]
DATED_LOG = T.StructType(FEATURE_LOG.fields + [T.StructField("feature_date", T.DateType())])
RAW_COLUMNS = [f.name for f in RAW_TRANSACTIONS.fields]
WIDE_COLUMNS = [f.name for f in STORED_SNAPSHOTS.fields]


class StoreExistsError(RuntimeError):
    """Raised when a build would replace an existing feature log."""


class FeatureStore:
    """Paths, readers and writers of one store location."""

    def __init__(self, spark: SparkSession, location: str, base_log: DataFrame | None = None):
        """``base_log`` layers the store over an existing, read-only feature log:
        reads see its rows plus everything appended here."""
        self.spark = spark
        self.location = location.rstrip("/")
        self.base_log = base_log

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "feature-store") -> "FeatureStore":
        """A store in a new folder under the session's shared checkpoint root."""
        return cls(spark, S.new_run_dir(spark, purpose))

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return S.path_exists(self.spark, self.path(name))

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """A table of the store; with a ``schema``, one that was never written or holds no rows is empty."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        empty = self.spark.createDataFrame([], schema)
        if not self.exists(name):
            return empty
        return self.spark.read.schema(empty.schema).parquet(self.path(name)).select(empty.columns)

    # ---- raw transactions -------------------------------------------------
    def _batch(self, table: str, batch_id: str | int) -> str:
        return f"{table}/batch_id={quote(str(batch_id), safe='')}"

    def write_batch(self, rows: DataFrame, table: str, batch_id: str | int) -> None:
        """Write one batch of ``table``; re-running it replaces the batch, also by no rows."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(self.path(self._batch(table, batch_id))))

    def has_batch(self, table: str, batch_id: str | int) -> bool:
        """True once the batch's write has finished."""
        return self.exists(f"{self._batch(table, batch_id)}/_SUCCESS")

    def batch(self, table: str, batch_id: str | int) -> DataFrame:
        return self.read(self._batch(table, batch_id))

    def write_raw_batch(self, rows: DataFrame, batch_id: str, table: str = RAW) -> None:
        self.write_batch(rows.select(RAW_COLUMNS), table, batch_id)

    def raw(self, table: str = RAW, without_batch: str | None = None) -> DataFrame:
        """Raw rows of all batches, or all but one; none if nothing was written yet."""
        rows = self.read(table, T.StructType(RAW_TRANSACTIONS.fields + [T.StructField("batch_id", T.StringType())]))
        if without_batch is not None:
            rows = rows.where(F.col("batch_id") != F.lit(without_batch))
        return rows.select(RAW_COLUMNS)

    def raw_batches(self) -> list[str]:
        """Ids of the raw batches that were written whole and hold rows."""
        rows = self.spark.read.schema(T.StructType().add("batch_id", "string")).parquet(self.path(RAW))
        return [batch for batch, in rows.distinct().collect() if self.has_batch(RAW, batch)]

    # ---- cleaned ----------------------------------------------------------
    def write_cleaned(self, cleaned: DataFrame) -> None:
        """Replace the whole table."""
        (cleaned.withColumn("batch_id", F.lit("initial")).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("batch_id").parquet(self.path(CLEANED)))

    def cleaned(self) -> DataFrame:
        return self.read(CLEANED, CLEANED_TRANSACTIONS)

    # ---- feature log ------------------------------------------------------
    def create_log(self, overwrite: bool = False) -> None:
        """Create an empty log; refuse to replace one unless ``overwrite``."""
        if self.exists(LOG) and not overwrite:
            raise StoreExistsError(f"feature log already exists at {self.path(LOG)}; pass overwrite=True")
        empty = self.spark.createDataFrame([], FEATURE_LOG).withColumn("feature_date", F.to_date("feature_ts"))
        # static: a dynamic overwrite by no rows would leave every partition in place
        (empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("feature_date").parquet(self.path(LOG)))

    def append_log(self, rows: DataFrame, rules: dict[str, int] | None = None) -> None:
        """Append feature rows; ``rules`` name the most rows that each quality count may reach.

        Counts are those of ``monitoring.feature_quality``; nothing is written
        when one is exceeded.
        """
        if rules:
            monitoring.check_quality(monitoring.feature_quality(rows.select(LOG_COLUMNS), FEATURE_NAMES), rules)
        (rows.select(LOG_COLUMNS).withColumn("feature_date", F.to_date("feature_ts"))
         .write.mode("append").partitionBy("feature_date").parquet(self.path(LOG)))

    def own_log(self, since: datetime | None = None) -> DataFrame:
        """Rows appended through this store (empty when none were).

        With ``since``, feature dates before its day are not read.
        """
        rows = self.read(LOG, DATED_LOG)
        published = [unquote(name.removeprefix("batch_id=")) for name in S.names_in(self.spark, self.path(PUBLISHED)) if name.startswith("batch_id=")]
        complete = [batch for batch in published if self.is_published(batch)]
        if complete:
            rows = rows.unionByName(self._published(complete))
        if since is not None:
            rows = rows.where(F.col("feature_date") >= F.lit(since.date()))
        return rows.select(LOG_COLUMNS)

    def is_published(self, batch_id: str) -> bool:
        return self.has_batch(PUBLISHED, batch_id)

    def publish_features(self, rows: DataFrame, batch_id: str) -> None:
        """Add a batch to the log; readers see none of its rows until all are written."""
        (rows.select(LOG_COLUMNS).withColumn("feature_date", F.to_date("feature_ts"))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("feature_date")
         .parquet(self.path(self._batch(PUBLISHED, batch_id))))

    def _published(self, batch_ids: list[str]) -> DataFrame:
        paths = [self.path(self._batch(PUBLISHED, batch)) for batch in batch_ids]
        return self.spark.read.schema(DATED_LOG).option("basePath", self.path(PUBLISHED)).parquet(*paths).select(DATED_LOG.names)

    def published_features(self, batch_ids: list[str]) -> DataFrame:
        """Log rows of the given published batches."""
        return self._published(batch_ids).select(LOG_COLUMNS)

    def quarantine_features(self, rows: DataFrame, batch_id: str) -> None:
        """Store the rows that a batch's check kept out, with their problem."""
        self.write_batch(rows.select(*LOG_COLUMNS, "problem"), KEPT_OUT, batch_id)

    def quarantined_features(self, batch_id: str) -> DataFrame:
        return self.read(self._batch(KEPT_OUT, batch_id), T.StructType(FEATURE_LOG.fields + [T.StructField("problem", T.StringType())]))

    def log(self, since: datetime | None = None) -> DataFrame:
        own = self.own_log(since)
        if self.base_log is None:
            return own
        return self.base_log.select(LOG_COLUMNS).unionByName(own)

    # ---- wide snapshots ---------------------------------------------------
    def write_wide(self, rows: DataFrame) -> None:
        """Add snapshots; rows of a snapshot time that is already stored are replaced."""
        (rows.select(WIDE_COLUMNS).withColumn("snapshot", F.date_format("feature_timestamp", "yyyyMMdd'T'HHmmssSSSSSS"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot").parquet(self.path(WIDE)))

    def wide(self) -> DataFrame:
        return self.read(WIDE, STORED_SNAPSHOTS)
