"""Exact positions in a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order keys (Spark samples the
key distribution, so even a heavily repeated prefix is split across tasks),
sorted within each partition, and numbered there; per-partition row counts --
one small row per partition -- turn the local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.session import ensure_checkpoint_dir

_PID_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def global_positions(df: DataFrame, order: list[Column | str], out: str = "position",
                     num_partitions: int | None = None) -> DataFrame:
    """Add the exact 0-based position of each row under ``order``.

    Ties are numbered consecutively in an arbitrary order.  The numbered rows
    are checkpointed to the shared checkpoint folder so the per-partition
    counts and the positions come from the same materialisation.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    pid = F.shiftright(F.col("_mid"), _PID_SHIFT)
    counts = sorted((r["pid"], r["n"]) for r in numbered.groupBy(pid.alias("pid")).count()
                    .withColumnRenamed("count", "n").collect())
    offsets, running = [], 0
    for p, c in counts:
        offsets.extend([F.lit(int(p)), F.lit(running)])
        running += c
    if not offsets:
        return numbered.drop("_mid").withColumn(out, F.lit(None).cast("long"))
    offset_of = F.create_map(*offsets)
    local = F.col("_mid") - F.shiftleft(pid, _PID_SHIFT)
    return numbered.withColumn(out, (F.element_at(offset_of, pid) + local).cast("long")).drop("_mid")


def dense_codes(values: DataFrame, col: str, out: str) -> DataFrame:
    """Codes 0, 1, 2, ... for the distinct non-NULL values of ``col`` in sorted order.

    Strings sort by code point (binary), which is Spark's default collation.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    return global_positions(distinct, [col], out).select(col, F.col(out).cast("long").alias(out))


def top_k(df: DataFrame, value: str, k: int, tie_break: list[str], rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``value`` (ties by ``tie_break`` ascending), ranked 1..k.

    ``orderBy().limit()`` plans a per-partition top-k and a merge of k rows
    per partition, so no task holds more than k rows per input partition.
    """
    from pyspark.sql import Window
    best = df.orderBy(F.col(value).desc(), *[F.col(c).asc() for c in tie_break]).limit(k)
    w = Window.orderBy(F.col(value).desc(), *[F.col(c).asc() for c in tie_break])
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))
