"""Model jobs obey the laws their results promise (their values depend on a fitted forest)."""

import math
import os

import pytest
from pyspark.sql import functions as F

from featurewright.plans import training


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_regressor_metrics_and_importances(spark, data_dir):
    bundle, scored = training.train_regression(spark, data_dir)
    train = scored.where(F.col("split") == "train")
    stats = train.agg(F.stddev_pop("avg_tx_amount_30d").alias("sd"), F.min("avg_tx_amount_30d").alias("lo"),
                      F.max("avg_tx_amount_30d").alias("hi")).first()
    metrics = {r["split"]: r for r in training.metrics.regression_metrics(scored, "avg_tx_amount_30d", "prediction",
                                                                           "split").collect()}
    n = scored.count()
    assert metrics["test"]["n_rows"] == math.ceil(0.2 * n)
    assert metrics["train"]["rmse"] >= 0 and metrics["train"]["rmse"] <= stats["sd"] + 1e-9
    imps = bundle.importances(spark).collect()
    assert abs(sum(r["importance"] for r in imps) - 1.0) < 1e-9 and all(r["importance"] >= 0 for r in imps)
    assert [r["importance"] for r in imps] == sorted((r["importance"] for r in imps), reverse=True)
    # serving: every prediction within the training target range, one entity alone scores as in the batch
    matrix = training.feature_matrix(spark, data_dir)
    served = training.models.predict(bundle, matrix, fill="zero")
    bounds = served.agg(F.min("prediction"), F.max("prediction")).first()
    assert stats["lo"] - 1e-9 <= bounds[0] and bounds[1] <= stats["hi"] + 1e-9
    one_id = served.orderBy("entity_id").first()
    alone = training.models.predict(bundle, matrix.where(F.col("entity_id") == one_id["entity_id"]), fill="zero").first()
    assert alone["prediction"] == one_id["prediction"]


def test_classifier_beats_majority_share(spark, data_dir):
    acc = {r["split"]: r for r in training.train_classifier(spark, data_dir).collect()}
    assert 0.0 <= acc["test"]["accuracy"] <= 1.0
    # the majority share of the training rows, from the same label rule and stratified split
    rows, _ = training.models.training_rows(training.feature_matrix(spark, data_dir), training.TARGET)
    labelled = training.median_split_label(rows, training.TARGET, "label")
    split = training.models.stratified_split(labelled, "entity_id", "label", 0.2, 42)
    counts = [r["count"] for r in split.where(F.col("split") == "train").groupBy("label").count().collect()]
    assert acc["train"]["n_rows"] == sum(counts)
    assert acc["train"]["accuracy"] >= max(counts) / sum(counts)


def test_noisy_target_residuals(spark, data_dir):
    m = training.feature_matrix(spark, data_dir)
    t = training.noisy_target(spark, data_dir).join(m, "entity_id")
    for kind, base, sd in [("avg", F.col("avg_tx_amount_30d"), 10.0), ("count", F.lit(50.0) * F.col("tx_count_30d"), 20.0)]:
        r = t.where(F.col("kind") == kind).select((F.col("target") - base).alias("e")).agg(
            F.count("e").alias("n"), F.avg("e").alias("m"), F.stddev_samp("e").alias("s")).first()
        if r["n"] >= 2:
            assert abs(r["m"]) <= 5 * sd / math.sqrt(r["n"])
            assert abs(r["s"] - sd) <= sd * 5 / math.sqrt(2 * r["n"])
    again = training.noisy_target(spark, data_dir)
    assert sorted(t.select("entity_id", "target").collect()) == sorted(again.join(m, "entity_id").select("entity_id", "target").collect())


def test_importances_are_read_from_the_store(spark, data_dir, tmp_path):
    saved = [("b", 0.25), ("a", 0.25), ("c", 0.5)]  # made up for the test; training would give others
    spark.createDataFrame(saved, "feature string, importance double").write.parquet(str(tmp_path / "models/regressor_importances"))
    assert [row.feature for row in training.feature_importance(spark, data_dir, str(tmp_path)).collect()] == ["c", "a", "b"]
