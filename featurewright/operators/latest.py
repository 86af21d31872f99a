"""Newest-version selection over versioned rows.

"Top row per group" is expressed as ``max(struct(order keys..., payload...))``
in a hash aggregation instead of a ``row_number()`` window.  The struct
compares field by field with NULL below any value, which is exactly
"descending, NULLs last"; and because ``max`` has a partial stage, a hot
entity contributes one row per map task to the shuffle instead of all of its
versions.  Exact duplicates collapse to one row.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.values import nan_to_null, ntz

LOG_ORDER = ["feature_ts", "created_at", "feature_value"]


def _version(*fields: Column | str) -> Column:
    return F.struct(*[F.col(f) if isinstance(f, str) else f for f in fields])


def versioned(log: DataFrame) -> DataFrame:
    """The log with NaN values as NULL, so NaN never wins over a real value."""
    return log.withColumn("feature_value", nan_to_null("feature_value"))


def up_to(log: DataFrame, as_of: str | datetime | None) -> DataFrame:
    """Versions with ``feature_ts <= as_of`` (all versions when ``as_of`` is None)."""
    return log if as_of is None else log.where(F.col("feature_ts") <= ntz(as_of))


def latest_features(log: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """One row per (entity_id, feature_name): the newest version's value and time.

    Newest means greatest ``feature_ts``, then ``created_at``, then value, with
    NULL last.  A NULL winner stays NULL: an older value does not show through.
    """
    return (versioned(up_to(log, as_of))
            .groupBy("entity_id", "feature_name")
            .agg(F.max(_version(*LOG_ORDER)).alias("w"))
            .select("entity_id", "feature_name",
                    F.col("w.feature_value").alias("feature_value"),
                    F.col("w.feature_ts").alias("feature_ts")))


def restrict_entities(log: DataFrame, entity_ids) -> DataFrame:
    """``None`` keeps every entity; a list keeps those ids exactly ([] keeps none).

    A DataFrame of ids is applied as a left-semi join, so large id sets are
    never pasted into the plan.
    """
    if entity_ids is None:
        return log
    if isinstance(entity_ids, DataFrame):
        ids = entity_ids.select(F.col(entity_ids.columns[0]).alias("entity_id"))
        return log.join(ids, "entity_id", "left_semi")
    ids = list(entity_ids)
    if not ids:
        return log.where(F.lit(False))
    return log.where(F.col("entity_id").isin(ids))


def latest_wide(log: DataFrame, names: list[str], entity_ids=None,
                as_of: str | datetime | None = None, keep_empty: bool = False,
                output: list[str] | None = None) -> DataFrame:
    """Wide matrix: entity_id plus one double column per feature name.

    Each cell is the value of the newest version of that (entity, name) at or
    before ``as_of``.  Selection and pivot are one aggregation keyed by entity
    only: one conditional ``max(struct)`` per name, so there is a single
    shuffle and no pivot-value discovery job.  Entities whose cells are all
    NULL (over every name in ``names``) are dropped unless ``keep_empty``;
    ``output`` picks which names become columns (default: all).
    """
    output = list(names) if output is None else list(output)
    rows = versioned(up_to(restrict_entities(log.where(F.col("entity_id").isNotNull()), entity_ids), as_of))
    rows = rows.where(F.col("feature_name").isin(names))
    if not names:
        return rows.select("entity_id")
    slots = [f"_f{i}" for i in range(len(names))]
    picks = [F.max(F.when(F.col("feature_name") == F.lit(n), _version(*LOG_ORDER))).alias(s)
             for n, s in zip(names, slots)]
    wide = rows.groupBy("entity_id").agg(*picks)
    wide = wide.select("entity_id", *[F.col(s).getField("feature_value").cast("double").alias(s) for s in slots])
    if not keep_empty:
        wide = wide.where(reduce(lambda a, b: a | b, [F.col(s).isNotNull() for s in slots]))
    slot_of = dict(zip(names, slots))
    return wide.select("entity_id", *[F.col(slot_of[n]).alias(n) for n in output])


def entity_features_long(log: DataFrame, entity_id: str) -> DataFrame:
    """Latest rows of one entity in long form, sorted by feature name."""
    one = log.where(F.col("entity_id") == F.lit(entity_id))
    return latest_features(one).orderBy(F.col("feature_name").asc())


SNAPSHOT_ORDER = ["feature_timestamp", "feature_version", "total_spent", "total_purchases",
                  "avg_purchase_amount", "days_since_last_purchase"]


def latest_snapshot(wide: DataFrame, as_of: str | datetime | None = None,
                    key: str = "customer_id", order: list[str] | None = None) -> DataFrame:
    """Newest whole row per key of a wide snapshot table.

    Rows are ranked by ``order`` (all descending, NULL last); the row's other
    columns ride along in the struct, so the winner comes out whole.
    """
    order = order or SNAPSHOT_ORDER
    rows = wide if as_of is None else wide.where(F.col("feature_timestamp") <= ntz(as_of))
    rest = [c for c in wide.columns if c != key and c not in order]
    return (rows.groupBy(key)
            .agg(F.max(_version(*order, *rest)).alias("w"))
            .select(key, *[F.col(f"w.{c}").alias(c) for c in wide.columns if c != key])
            .select(*wide.columns))


def last_arrived(rows: DataFrame, key: str = "transaction_id", arrival: str = "loaded_at") -> DataFrame:
    """One row per key: the one with the greatest arrival time, all columns kept."""
    rest = [c for c in rows.columns if c not in (key, arrival)]
    return (rows.groupBy(key)
            .agg(F.max(_version(arrival, *rest)).alias("w"))
            .select(key, *[F.col(f"w.{c}").alias(c) for c in rows.columns if c != key])
            .select(*rows.columns))
