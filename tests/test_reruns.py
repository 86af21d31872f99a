"""Jobs that write can be stopped and run again without losing or doubling rows."""

import uuid

import pytest
from pyspark.sql import functions as F
from featurewright.operators import monitoring, quantiles, selection
from featurewright.plans import snapshots, store, training, transactions
from featurewright.sources import tables
from featurewright.sources.store import LOG_COLUMNS, QUARANTINE, RAW, FeatureStore, StoreExistsError


@pytest.fixture
def place(scratch):
    return f"{scratch}/{uuid.uuid4().hex}"


@pytest.fixture
def odd(data_root):
    return f"{data_root}/odd"


def _rows(frame, columns=None):
    return sorted(map(repr, frame.select(columns or frame.columns).collect()))


def test_refresh_after_a_stopped_first_run(spark, odd, place):
    target = FeatureStore(spark, place)
    spark.range(1).write.parquet(f"{target.path(RAW)}/batch_id=initial/_temporary/0")  # what a stopped write leaves
    stable = [c for c in LOG_COLUMNS if c != "created_at"]
    first = _rows(store.refresh_data(spark, odd, store_dir=place), stable)
    raw = _rows(target.raw())
    assert len(raw) == tables.transactions(spark, odd).where("loaded_at < timestamp_ntz'2025-10-02'").count()
    assert first == _rows(store.refresh_data(spark, odd), stable)
    store.refresh_data(spark, odd, store_dir=place)
    assert _rows(target.raw()) == raw


def test_overwriting_a_log_removes_its_rows(spark, odd, place):
    count = store.build_feature_store(spark, odd, store_dir=place).count()
    with pytest.raises(StoreExistsError):
        store.build_feature_store(spark, odd, store_dir=place)
    store.build_feature_store(spark, odd, store_dir=place, overwrite=True)
    assert FeatureStore(spark, place).own_log().count() == count > 0


def test_a_snapshot_time_is_stored_once(spark, odd, place):
    first = _rows(snapshots.wide_snapshot_write(spark, odd, store_dir=place))
    snapshots.wide_snapshot_write(spark, odd, at="2025-09-01 00:00:00", store_dir=place)
    assert _rows(snapshots.wide_snapshot_write(spark, odd, store_dir=place)) == first
    assert FeatureStore(spark, place).wide().count() == 2 * len(first)


def _transactions(spark, payloads):
    rows = spark.createDataFrame([(f"t{i}", f"c{i}", text) for i, text in enumerate(payloads)], "transaction_id string, customer_id string, metadata string")
    late = F.expr("timestamp_ntz'2025-09-30'")
    return rows.select("transaction_id", "customer_id", late.alias("transaction_ts"), F.lit(5.0).alias("amount"), F.lit("web").alias("channel"),
                       "metadata", late.alias("loaded_at"))


def test_a_corrected_batch_leaves_quarantine(spark, place):
    target = FeatureStore(spark, place)
    for payloads, bad in ((["{}", "{"], 1), (["{}", "{}"], 0)):
        transactions.ingest_batch(target, _transactions(spark, payloads), "day")
        assert (target.raw().count(), target.raw(QUARANTINE).count()) == (2 - bad, bad)


def test_appending_a_batch_again_appends_nothing(spark, odd, place):
    first = _rows(transactions.append_new_transactions(spark, odd, store_dir=place))
    target = FeatureStore(spark, place)
    count = target.raw().count()
    assert _rows(transactions.append_new_transactions(spark, odd, store_dir=place)) == first
    assert target.raw().count() == count
    assert transactions.append_new(target, tables.transactions(spark, odd), "again").count() == 0


def test_broken_rules_block_a_write(spark, odd, place):
    target, log = FeatureStore(spark, place), tables.feature_log(spark, odd)
    with pytest.raises(monitoring.QualityRuleError):
        target.append_log(log, {"null_value": 0})
    assert target.own_log().count() == 0
    target.append_log(log, {"null_value": log.count()})
    assert target.own_log().count() == log.count()


def test_a_feature_without_pairs_has_a_correlation_row(spark):
    rows = spark.createDataFrame([(1.0, None, 2.0), (2.0, None, 4.0)], "a double, b double, y double")
    assert {row.feature: (row.n_pairs, row.correlation) for row in selection.correlation(rows, ["a", "b"], "y").collect()} == {
        "a": (2, pytest.approx(1.0)), "b": (0, None)}


def test_quantiles_with_infinite_values(spark):
    rows = spark.range(3000).selectExpr("CASE id WHEN 0 THEN double('-inf') WHEN 1 THEN double('inf') ELSE double(id) END AS v")
    found = quantiles.exact_quantiles(rows, "v", [0, 0.5, 1], num_partitions=7)
    assert found[()] == {0: float("-inf"), 0.5: 1500.5, 1: float("inf")}
    same = quantiles.exact_quantiles(spark.range(900).selectExpr("double('inf') AS v", "string(NULL) AS g"), "v", [0.3, 0.5], ["g"], 4)
    assert same == {(None,): {0.3: float("inf"), 0.5: float("inf")}}


def test_classifier_gives_code_and_label(spark, data_root, place):
    data = f"{data_root}/sf0.001"
    bundle, _ = training.train_classification(spark, data, f"{place}/models/classifier", num_trees=5, max_depth=4)
    found = {row.entity_id: row for row in training.batch_classify(spark, data, store_dir=place).collect()}
    assert {(row.predicted_code, row.predicted_label) for row in found.values()} <= {(0, "High Value"), (1, "Low Value")}
    one = next(iter(found))
    matrix = training.feature_matrix(spark, data)
    assert training.classify(bundle, matrix.withColumn(training.TARGET, F.lit(-1.0)), one).collect() == [found[one]]
    with pytest.raises(LookupError):
        training.classify(bundle, matrix, "nobody")
