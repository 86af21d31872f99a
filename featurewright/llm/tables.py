"""Reading text tables and keeping intermediate results in the shared run folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from featurewright.session import new_run_dir
from featurewright.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class RunFolder:
    """A new folder under ``spark.checkpoint.dir`` for one run's intermediate tables.

    Written tables cut the lineage: a lost executor never costs more than the
    step that is running.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = new_run_dir(spark, purpose)

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` as table ``name`` and return it as read back."""
        path = f"{self.path}/{name}"
        frame.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` of text in each.

    A single longer text stays whole in a batch of its own.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)
