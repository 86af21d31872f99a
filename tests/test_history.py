"""Rollbacks of the feature log and selection by an L1-regularised model."""

import json
import math
import os
import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurewright.operators import latest, selection
from featurewright.plans import history, training
from featurewright.sources import tables
from featurewright.sources.store import FeatureStore
from tests.oracle import assert_matches

MOMENT = "2025-10-01 00:00:00"


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_rollback_restores_what_was_served(spark, data_root, tmp_path, size):
    data_dir = os.path.join(data_root, size)
    log = tables.feature_log(spark, data_dir)
    store = FeatureStore(spark, str(tmp_path), log)
    appended = history.rollback(store, MOMENT)
    assert appended.count() > 0
    assert_matches(appended.drop("created_at"), history.ROLLBACK_ROWS_SQL, data_dir)
    then = latest.latest_features(log.where((F.col("feature_ts") <= MOMENT) & (F.col("created_at") <= MOMENT)))
    values = [{(r.entity_id, r.feature_name): r.feature_value for r in served.where("entity_id IS NOT NULL AND feature_value IS NOT NULL").collect()}
              for served in (then, latest.latest_features(store.log()))]
    assert values[0] == values[1]
    assert history.rollback(store, MOMENT).count() == 0


def test_full_feature_set_equals_plain_python(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    at, customers = datetime(2025, 10, 1), {}
    for row in tables.transactions(spark, data_dir).where("customer_id IS NOT NULL AND transaction_ts <= '2025-10-01'").collect():
        customers.setdefault(row.customer_id, []).append(row)
    want = {}
    for customer, rows in customers.items():
        amounts = {id(row): 0.0 if row.amount is None or math.isnan(row.amount) else row.amount for row in rows}
        recent = [row for row in rows if row.transaction_ts >= at - timedelta(days=30)]
        year = [amounts[id(row)] for row in rows if row.transaction_ts >= at - timedelta(days=365)]
        promos, baskets = [], []
        for row in recent:
            try:
                payload = json.loads(row.metadata or "null")
            except ValueError:
                payload = None
            payload = payload if isinstance(payload, dict) else {}
            promos.append(isinstance(payload.get("promo"), str) and payload["promo"] != "")
            if isinstance(payload.get("items"), list):
                found = [item.get("qty") if isinstance(item, dict) else None for item in payload["items"]]
                baskets.append(sum(int(q) for q in found if type(q) is int or isinstance(q, str) and re.fullmatch("[0-9]+", q)))
        spent = [amounts[id(row)] for row in recent]
        values = {"days_since_last_purchase": (at.date() - max(row.transaction_ts for row in rows).date()).days}
        values |= {"total_spent_365d": sum(year)} if year else {}
        values |= {"avg_basket_qty_30d": sum(baskets) / len(baskets)} if baskets else {}
        if recent:
            values |= {"avg_tx_amount_30d": sum(spent) / len(spent), "sum_tx_amount_30d": sum(spent), "tx_count_30d": len(spent),
                       "high_value_tx_count_30d": sum(x >= 100 for x in spent), "promo_share_30d": sum(promos) / len(promos)}
        want |= {(customer, name): pytest.approx(value, abs=1e-6) for name, value in values.items()}
    found = history.refresh_full_feature_set(spark, data_dir).collect()
    assert {(row.entity_id, row.feature_name): row.feature_value for row in found} == want and len(found) == len(want)


def test_lasso_meets_the_optimality_conditions(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(400, 3))
    x = np.column_stack([base, base[:, 0] + 0.01 * rng.normal(size=400), np.full(400, 0.1)])
    y = 3 * base[:, 0] - base[:, 1] + rng.normal(size=400)
    names = [f"x{i}" for i in range(5)]

    def fit(values):
        return selection.lasso(spark.createDataFrame([(*map(float, row), float(t)) for row, t in zip(values, y)], [*names, "y"]), names, "y", 0.1)

    found = fit(x)
    b = np.array([found[name] for name in names])
    z = np.divide(x - x.mean(0), x.std(0), where=x.std(0) > 1e-12, out=np.zeros_like(x))
    slope = z.T @ ((y - y.mean()) / y.std() - z @ b) / len(y)
    assert b[4] == 0 and b[2] == 0 and np.count_nonzero(b) >= 2
    for j in range(4):  # the slope is the penalty where a coefficient isn't 0, and no steeper elsewhere
        assert slope[j] == pytest.approx(0.1 * np.sign(b[j]), abs=1e-8) if b[j] else abs(slope[j]) <= 0.1 + 1e-8
    assert list(fit(x * [5, 0.01, 1000, 1, 1]).values()) == pytest.approx(b, abs=1e-7)


def test_lasso_job_lists_every_predictor(spark, data_root):
    rows = training.select_by_lasso(spark, os.path.join(data_root, "odd")).collect()
    assert sorted(r.feature for r in rows) == sorted(training.PREDICTORS)
    assert all(r.selected == int(r.coefficient != 0) for r in rows) and any(r.selected for r in rows)
