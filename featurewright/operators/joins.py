"""Joins: star join, lookup join, zero-filled left join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_join(facts: DataFrame, customers: DataFrame, products: DataFrame,
              since: str | None = None, date_col: str = "purchase_date") -> DataFrame:
    """Inner-join facts to two dimensions on exact keys, from ``since`` on.

    No join hints: adaptive execution broadcasts a dimension when its runtime
    size is under the threshold and splits skewed fact keys otherwise.
    """
    f = facts if since is None else facts.where(F.col(date_col) >= F.lit(since).cast("date"))
    return f.join(customers, "customer_id", "inner").join(products, "product_id", "inner")


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, max_bytes: int = 16 << 20) -> DataFrame:
    """Left-join a lookup table that has one row for each ``key``.

    A table whose keys take at most ``max_bytes`` is broadcast, so frequent
    keys stay where they are; a larger one is joined by a shuffle.
    """
    size = lookup.agg(F.sum(F.octet_length(F.col(key).cast("string")) + 16)).first()[0] or 0
    return rows.join(F.broadcast(lookup) if size <= max_bytes else lookup, key, "left")


def left_join_zero_fill(entities: DataFrame, features: DataFrame, key: str,
                        zeros: dict[str, object] | None = None) -> DataFrame:
    """Every entity gets a row; entities without features get zeros."""
    cols = [c for c in features.columns if c != key]
    zeros = zeros or {}
    joined = entities.join(features, key, "left")
    dtypes = dict(features.dtypes)
    fills = {}
    for c in cols:
        z = zeros.get(c, 0.0 if dtypes[c] in ("double", "float") else 0)
        fills[c] = F.coalesce(F.col(c), F.lit(z).cast(dtypes[c]))
    return joined.withColumns(fills).select(*entities.columns, *cols)
