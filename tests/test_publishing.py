"""Checked publication of feature batches, and descriptions of stored values from daily profiles."""

import math
import os
import statistics
from bisect import bisect_right
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from featurewright.operators import distributions, monitoring
from featurewright.plans import publishing
from featurewright.schemas import FEATURE_LOG
from featurewright.sources import tables
from featurewright.sources.store import FeatureStore

NAME = "tx_count_30d"


def _batch(spark, values):
    """Versions of one feature at one moment, made up for the test."""
    at = datetime(2025, 10, 1)
    return spark.createDataFrame([(f"{entity}_{NAME}", entity, NAME, value, at, at, "manual") for entity, value in values], FEATURE_LOG)


def test_a_batch_is_published_once_and_whole(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path), _batch(spark, [("old", 1.0)]))
    batch = _batch(spark, [("a", 2.0), ("a", 3.0), ("a", 3.0), ("b", math.inf), (None, 1.0), ("c", 5.0)])
    judged = Counter((r.entity_id, r.feature_value, r.problem) for r in publishing.publish(store, batch, "one").collect())
    assert judged == Counter([("a", 3.0, None), ("c", 5.0, None), ("a", 2.0, "superseded"), ("a", 3.0, "superseded"),
                              ("b", math.inf, "no value"), (None, 1.0, "no entity")])
    served = [("a", 3.0), ("c", 5.0), ("old", 1.0)]
    assert sorted((r.entity_id, r.feature_value) for r in store.log().collect()) == served
    assert publishing.publish(store, batch, "one").count() == 6 and store.log().count() == 3


def test_readers_skip_a_batch_whose_write_was_stopped(spark, tmp_path):
    store, batch = FeatureStore(spark, str(tmp_path)), _batch(spark, [("a", 2.0), ("b", 3.0)])
    publishing.publish(store, batch, "x/1")
    os.remove(tmp_path / "published_features" / "batch_id=x%2F1" / "_SUCCESS")
    assert store.log().count() == 0
    publishing.publish(store, batch, "x/1")
    assert store.log().count() == 2 and store.log(since=datetime(2025, 10, 2)).count() == 0


def test_a_broken_rule_publishes_nothing(spark, tmp_path):
    store, batch = FeatureStore(spark, str(tmp_path)), _batch(spark, [("a", 2.0), ("b", None)])
    with pytest.raises(monitoring.QualityRuleError):
        publishing.publish(store, batch, "one", {"no value": 0})
    assert store.log().count() == 0 and store.quarantined_features("one").count() == 0
    assert publishing.publish(store, batch, "one", {"no value": 1, "no entity": 0}).count() == 2


def _gap(a, b):
    a, b = sorted(a), sorted(b)
    return max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in a + b)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_months_equal_plain_python_however_the_log_is_cut(spark, data_root, tmp_path, size):
    log = tables.feature_log(spark, os.path.join(data_root, size))
    months = {}
    for row in log.where("entity_id IS NOT NULL").collect():
        months.setdefault((row.feature_name, row.feature_ts.date().replace(day=1)), []).append(row.feature_value)
    store = FeatureStore(spark, str(tmp_path))
    third = F.pmod(F.hash("entity_id", "feature_ts"), F.lit(3))
    for run in (2, 0, 1, 0):
        publishing.profile_features(store, log.where(third == run), str(run))
    found = publishing.monthly_distributions(publishing.feature_profiles(store)).collect()
    assert len(found) == len(months)
    before = {}
    for row in sorted(found, key=lambda row: (row.feature_name, row.month)):
        stored = months[row.feature_name, row.month]
        values = [x for x in stored if x is not None and not math.isnan(x)]
        assert (row.n_rows, row.n_values) == (len(stored), len(values))
        if not values:
            assert (row.mean_value, row.std_value, row.median_value, row.ks_distance) == (None,) * 4
            continue
        assert row.mean_value == pytest.approx(statistics.fmean(values))
        assert row.std_value == (pytest.approx(statistics.stdev(values), abs=1e-9) if len(values) > 1 else None)
        assert max(sum(x < row.median_value for x in values), sum(x > row.median_value for x in values)) <= 0.51 * len(values)
        earlier = before.get(row.feature_name)
        assert row.ks_distance == (pytest.approx(_gap(earlier, values), abs=0.02) if earlier else None)
        before[row.feature_name] = values


def test_spans_of_days_are_compared_from_profiles(spark):
    def span(day, values):
        return [("a", "e", "f", float(x), datetime(2025, 3, day), datetime(2025, 3, day), "manual") for x in values]

    log = spark.createDataFrame(span(1, range(100)) + span(2, range(100, 200)) + span(3, range(50, 250)), FEATURE_LOG)
    row = distributions.compare_spans(distributions.daily_profiles(log), ("2025-03-01", "2025-03-02"), ("2025-03-03", "2025-03-03")).first()
    assert (row.mean_before, row.mean_after, row.mean_shift) == (99.5, 149.5, 50.0)
    assert row.ks_distance == pytest.approx(0.25, abs=0.01)
