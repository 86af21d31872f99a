"""Worked examples on the documented example transactions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from featurewright.operators import aggregates, cleaning, latest, monitoring, transforms
from featurewright.plans.store import build_store, refresh_store
from featurewright.schemas import RAW_TRANSACTIONS
from featurewright.sources.store import FeatureStore, StoreExistsError
from tests.seed import seed_frame


def _agg(spark, as_of, include_future=False, extra=()):
    measures = cleaning.cleaned_measures(seed_frame(spark, extra))
    rows = aggregates.customer_agg_30d(measures, as_of, include_future=include_future).collect()
    return {r["customer_id"]: (round(r["avg_tx_amount_30d"], 6), r["tx_count_30d"], r["high_value_tx_count_30d"])
            for r in rows}


def test_cleaning_derives_promo_weekday_and_flag(spark):
    rows = {r["transaction_id"]: r for r in cleaning.clean_transactions(seed_frame(spark)).collect()}
    assert (rows["tx0001"]["promo_code"], rows["tx0001"]["day_of_week"], rows["tx0001"]["high_value_flag"]) == ("X", 6, 1)
    assert (rows["tx0002"]["promo_code"], rows["tx0002"]["day_of_week"]) == ("NO_PROMO", 1)
    assert rows["tx0010"]["day_of_week"] == 7


@pytest.mark.parametrize("as_of,include_future,expected", [
    ("2025-10-11", True, {"cust01": (78.5, 3, 1), "cust02": (158.333333, 3, 2), "cust03": (50.0, 2, 0),
                          "cust04": (147.5, 2, 1), "cust05": (120.0, 2, 1)}),
    ("2025-10-11", False, {"cust01": (97.75, 2, 1), "cust02": (162.5, 2, 1), "cust03": (50.0, 2, 0),
                           "cust04": (200.0, 1, 1), "cust05": (180.0, 1, 1)}),
    ("2025-10-21", False, {"cust01": (80.25, 2, 1), "cust02": (158.333333, 3, 2), "cust03": (50.0, 2, 0),
                           "cust04": (147.5, 2, 1), "cust05": (120.0, 2, 1)}),
    ("2025-11-10", False, {"cust01": (40.0, 1, 0), "cust02": (150.0, 1, 1), "cust04": (95.0, 1, 0),
                           "cust05": (60.0, 1, 0)}),
    ("2025-11-20", False, {}),
])
def test_customer_agg_30d_worked_examples(spark, as_of, include_future, expected):
    assert _agg(spark, as_of, include_future) == expected


def test_store_sequence(spark, scratch):
    store = FeatureStore(spark, f"{scratch}/seed-store")
    appended = build_store(store, seed_frame(spark), "2025-10-21 00:00:00")
    assert appended.count() == 15
    stats = monitoring.feature_statistics(store.log()).first()
    assert (stats["total_entities"], stats["total_features"], stats["unique_feature_names"]) == (5, 15, 3)
    assert stats["avg_feature_value"] == pytest.approx(38.1389, abs=1e-4)
    assert stats["max_feature_value"] == pytest.approx(158.3333, abs=1e-4)
    assert stats["std_feature_value"] == pytest.approx(58.7848, abs=1e-4)
    with pytest.raises(StoreExistsError):
        store.create_log()
    # the one-hour guard is inclusive: nothing is refreshed an hour later
    _, added = refresh_store(store, "2025-10-21 01:00:00")
    assert added == 0
    _, added = refresh_store(store, "2025-11-10 00:00:00")
    assert added == 4
    wide = {r["entity_id"]: r for r in latest.latest_wide(store.log(), ["avg_tx_amount_30d", "tx_count_30d",
                                                                       "high_value_tx_count_30d"]).collect()}
    assert (wide["cust01"]["avg_tx_amount_30d"], wide["cust01"]["tx_count_30d"]) == (40.0, 2.0)
    assert wide["cust03"]["avg_tx_amount_30d"] == 50.0
    names = ["avg_tx_amount_30d", "tx_count_30d", "high_value_tx_count_30d"]
    at = lambda t: [r.asDict() for r in latest.latest_wide(store.log(), names, ["cust01"], as_of=t).collect()]
    assert at("2025-10-20 00:00:00") == []
    assert at("2025-10-21 00:00:00")[0]["avg_tx_amount_30d"] == 80.25
    assert at("2025-11-10 00:00:00")[0]["avg_tx_amount_30d"] == 40.0


def test_median_split_and_labels(spark):
    agg = aggregates.customer_agg_30d(cleaning.cleaned_measures(seed_frame(spark)), "2025-10-21")
    out = {r["customer_id"]: r["label"] for r in transforms.median_split_label(agg, "avg_tx_amount_30d", "label").collect()}
    assert out == {"cust01": "Low Value", "cust02": "High Value", "cust03": "Low Value", "cust04": "High Value",
                   "cust05": "Low Value"}


def test_transform_worked_examples(spark):
    df = spark.createDataFrame([(15.0,), (85.0,), (200.0,), (300.0,)], "x double")
    lo, hi = transforms.minmax_bounds(df, "x")
    scaled = {r["x"]: r["m"] for r in df.select("x", transforms.minmax("x", lo, hi).alias("m")).collect()}
    assert scaled[85.0] == pytest.approx(0.245614, abs=1e-6) and scaled[200.0] == pytest.approx(0.649123, abs=1e-6)
    pop = transforms.fit_scaler(df, ["x"], ddof=0)
    samp = transforms.fit_scaler(df, ["x"], ddof=1)
    assert pop.std["x"] == pytest.approx(108.915105, abs=1e-6)
    assert samp.std["x"] == pytest.approx(125.764330, abs=1e-6)
    assert transforms.fit_medians(df, ["x"]).values["x"] == 142.5
    z = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    stats = transforms.fit_scaler(z, ["x"])
    got = sorted(r[0] for r in z.select(transforms.scaled("x", stats, "x")).collect())
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    ids = spark.createDataFrame([("cust01",)], "id string")
    assert ids.select(transforms.hash_bucket("id")).first()[0] == 634


def test_target_encoding_of_seed_channels(spark):
    mapping = {r["channel"]: r["target_mean"] for r in
               transforms.fit_target_encoding(seed_frame(spark), "channel", "amount").collect()}
    assert mapping["web"] == pytest.approx(87.583333, abs=1e-6)
    assert mapping["app"] == pytest.approx(80.0) and mapping["pos"] == pytest.approx(250.0)


def test_edge_rows(spark):
    # made-up rows for the test: NULL and NaN amounts, NULL time, malformed payload, amount exactly 100
    extra = [("e1", "cust09", datetime(2025, 10, 20), None, "web", None, datetime(2025, 10, 21)),
             ("e2", "cust09", datetime(2025, 10, 20), float("nan"), "web", '{"promo": 5}', datetime(2025, 10, 21)),
             ("e3", "cust09", None, 50.0, "web", '{"promo": "Q"}', datetime(2025, 10, 21)),
             ("e4", "cust09", datetime(2025, 9, 21), 100.0, "web", '{"promo": "Q"', datetime(2025, 10, 21)),
             ("e5", None, datetime(2025, 10, 20), 10.0, "web", '{"promo": ""}', datetime(2025, 10, 21))]
    raw = seed_frame(spark, extra)
    cleaned = {r["transaction_id"]: r for r in cleaning.clean_transactions(raw).collect()}
    assert "e3" not in cleaned
    assert cleaned["e1"]["amount_filled"] == 0.0 and cleaned["e2"]["amount_filled"] == 0.0
    assert cleaned["e2"]["high_value_flag"] == 0 and cleaned["e4"]["high_value_flag"] == 1
    assert cleaned["e2"]["promo_code"] == "NO_PROMO" and cleaned["e4"]["promo_code"] == "NO_PROMO"
    assert cleaned["e5"]["promo_code"] == ""
    tagged = cleaning.tag_payload_validity(raw)
    assert [r[0] for r in cleaning.bad_rows(tagged).collect()] == ["e4"]
    agg = _agg(spark, "2025-10-21", extra=extra)
    # the window is inclusive at both ends: e4 sits exactly on the lower bound
    assert agg["cust09"] == (round(100.0 / 3, 6), 3, 1)
    assert agg[None] == (10.0, 1, 0)


def test_latest_null_winner_hides_older_value(spark):
    t0, t1 = datetime(2025, 1, 1), datetime(2025, 1, 2)
    log = spark.createDataFrame([
        ("a_x", "a", "x", 1.0, t0, t0, "manual"),
        ("a_x", "a", "x", None, t1, t1, "manual"),
        ("a_y", "a", "y", 2.0, t0, t1, "manual"),
        ("a_y", "a", "y", 3.0, t0, t1, "manual"),
        ("a_y", "a", "y", float("nan"), t1, t1, "manual"),
    ], "feature_id string, entity_id string, feature_name string, feature_value double, created_at timestamp_ntz, "
       "feature_ts timestamp_ntz, source string")
    got = {r["feature_name"]: r["feature_value"] for r in latest.latest_features(log).collect()}
    assert got == {"x": None, "y": None}
    got = {r["feature_name"]: r["feature_value"] for r in latest.latest_features(log.where(F.col("created_at") == t0)).collect()}
    assert got == {"x": 1.0, "y": 3.0}
    assert latest.latest_wide(log, ["x", "y"]).count() == 0
    assert latest.latest_wide(log, ["x", "y"], entity_ids=[]).count() == 0


def test_empty_store_keeps_schema(spark):
    empty = spark.createDataFrame([], RAW_TRANSACTIONS)
    agg = aggregates.customer_agg_30d(cleaning.cleaned_measures(empty), "2025-10-21")
    assert agg.count() == 0 and agg.columns == ["customer_id", "avg_tx_amount_30d", "tx_count_30d",
                                                "high_value_tx_count_30d"]


def test_ingest_reports_and_replaces_batches(spark, scratch):
    from featurewright.plans.transactions import ingest_batch
    # made-up rows for the test: one malformed payload among the example rows
    bad = [("e9", "cust09", datetime(2025, 10, 20), 5.0, "web", '{"promo": ', datetime(2025, 10, 21))]
    store = FeatureStore(spark, f"{scratch}/ingest-store")
    assert ingest_batch(store, seed_frame(spark, bad), "b1") == 12
    assert ingest_batch(store, seed_frame(spark, bad), "b1") == 12
    assert store.raw().count() == 12 and store.raw("quarantine").count() == 1
    report = store.read("ingest_report").first()
    assert (report["appended"], report["quarantined"]) == (12, 1)
