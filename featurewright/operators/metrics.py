"""Model evaluation metrics as grouped aggregations over prediction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, y: str, p: str, split: str = "split") -> DataFrame:
    """Per split: rows, RMSE and R squared (NULL when the target has no variance).

    The total sum of squares is ``n * var_pop(y)``, which Spark computes with
    a numerically stable streaming update in the same aggregation.
    """
    err = (F.col(y) - F.col(p))
    return (df.groupBy(split)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg(err * err).alias("_mse"),
                 F.sum(err * err).alias("_sse"),
                 F.var_pop(y).alias("_var"))
            .select(split, "n_rows", F.sqrt("_mse").alias("rmse"),
                    F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("n_rows")))
                    .alias("r2")))


def accuracy(df: DataFrame, y: str, p: str, split: str = "split") -> DataFrame:
    """Per split: rows and the share of exact matches between truth and prediction."""
    hit = F.coalesce(F.col(y) == F.col(p), F.lit(False)).cast("double")
    return df.groupBy(split).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(hit).alias("accuracy"))


def classification_report(df: DataFrame, y: str, p: str) -> DataFrame:
    """Precision, recall, F1 and support per class seen in truth or prediction,
    then 'macro avg' and 'weighted avg' rows; any 0/0 counts as 0.

    The confusion counts are one grouped aggregation; classes come from both
    columns so a class that is only ever predicted still gets a row.
    """
    pairs = df.groupBy(F.col(y).alias("y"), F.col(p).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    per_true = pairs.groupBy(F.col("y").alias("label")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("y") == F.col("p"), F.col("n"))).alias("tp"))
    per_pred = pairs.groupBy(F.col("p").alias("label")).agg(F.sum("n").alias("predicted"))
    z = F.lit(0.0)
    classes = (per_true.join(per_pred, "label", "full")
               .select("label", F.coalesce("support", F.lit(0)).cast("long").alias("support"),
                       F.coalesce("tp", F.lit(0)).cast("double").alias("tp"),
                       F.coalesce("predicted", F.lit(0)).cast("double").alias("predicted")))
    classes = classes.select(
        "label", "support",
        F.coalesce(F.try_divide("tp", "predicted"), z).alias("precision"),
        F.coalesce(F.try_divide("tp", F.col("support").cast("double")), z).alias("recall"))
    classes = classes.withColumn(
        "f1", F.coalesce(F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")), z))
    total = F.sum("support")
    avgs = classes.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.coalesce(F.try_divide(F.sum(F.col("precision") * F.col("support")), total), z).alias("wp"),
        F.coalesce(F.try_divide(F.sum(F.col("recall") * F.col("support")), total), z).alias("wr"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), total), z).alias("wf"),
        total.cast("long").alias("n"))
    macro = avgs.select(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                        F.col("mf").alias("f1"), F.col("n").alias("support"))
    weighted = avgs.select(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                           F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").alias("support"))
    cols = ["label", "precision", "recall", "f1", "support"]
    return classes.select(*cols).unionByName(macro).unionByName(weighted)
