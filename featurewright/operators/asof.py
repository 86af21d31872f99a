"""Point-in-time (as-of) join of a spine of (entity, time) rows to a feature log.

For each spine row and feature name the answer is the newest log version with
``feature_ts <= time`` (newest by feature_ts, created_at, value; NULL last).
An inequality join would pair every spine row with an entity's whole history,
and a window over ``partitionBy(entity)`` would put a hot entity's entire log
in one task.  Instead log rows and spine probes are sorted together and
scanned for the newest version of each feature so far; a huge entity spreads
over many parts of that scan.  At equal times log rows come before probes, so
the bound is inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.functions.values import nan_to_null
from featurewright.operators.sequence import in_parts, scan


def asof_features(spine: DataFrame, log: DataFrame, names: list[str], entity_col: str = "customer_id",
                  time_col: str = "as_of_ts", parts: int | None = None) -> DataFrame:
    """Spine rows plus one double column per feature name, as known at each row's time."""
    versions = (log.where(F.col("entity_id").isNotNull() & F.col("feature_name").isin(names))
                .select("entity_id", F.col("feature_ts").alias("t"), F.lit(0).alias("side"), "feature_name", "created_at",
                        nan_to_null("feature_value").alias("feature_value")))
    probes = (spine.select(F.col(entity_col).alias("entity_id"), F.col(time_col).alias("t"))
              .where(F.col("entity_id").isNotNull() & F.col("t").isNotNull()).distinct().withColumn("side", F.lit(1)))
    order = ["t", "side"]
    rows = in_parts(versions.unionByName(probes, allowMissingColumns=True), "entity_id", order, parts)
    version = F.struct("t", "created_at", "feature_value")
    newest = {f"_v{i}": (F.max, F.when(F.col("feature_name") == F.lit(n), version)) for i, n in enumerate(names)}
    known = scan(rows, "entity_id", order, newest).where(F.col("side") == 1).select(
        F.col("entity_id").alias("_e"), F.col("t").alias("_t"),
        *[F.col(c)["feature_value"].cast("double").alias(n) for n, c in zip(names, newest)])
    joined = spine.join(known, (spine[entity_col] == known["_e"]) & (spine[time_col] == known["_t"]), "left")
    return joined.select(*spine.columns, *names)
