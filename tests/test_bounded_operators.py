"""Operators built to keep hot keys out of single tasks agree with brute force."""

import math
import random
import statistics
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from featurewright.operators import aggregates, asof, models, quantiles, ranking


@pytest.fixture(scope="module")
def purchases(spark):
    # made-up purchases: one hot customer, a NULL customer, NULL amounts and exact copies
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        cust = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"c{i % 11}")
        day = datetime(2025, 1, 1) + timedelta(days=rnd.randint(0, 40))
        amount = None if i % 7 == 0 else round(rnd.uniform(-20, 300), 2)
        rows.append((i // 2, cust, day.date(), amount))
    rows += rows[:25]
    return spark.createDataFrame(rows, "purchase_id bigint, customer_id string, purchase_date date, sale_amount double")


def _rows(df, cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=lambda t: tuple((x is None, str(x)) for x in t))


ORDER = ["purchase_date", "purchase_id"]


def _w():
    return Window.partitionBy("customer_id").orderBy(*ORDER)


def test_global_positions_and_dense_codes(spark):
    values = [f"k{random.Random(i).randint(0, 300):03d}" for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "k string")
    pos = sorted((r["position"], r["k"]) for r in ranking.global_positions(df, ["k"], num_partitions=5).collect())
    assert [p for p, _ in pos] == list(range(len(values)))
    assert [k for _, k in pos] == sorted(values)
    codes = {r["k"]: r["code"] for r in ranking.dense_codes(df, "k", "code").collect()}
    assert [codes[k] for k in sorted(codes)] == list(range(len(codes)))


@pytest.mark.parametrize("partitions", [None, 1, 5, 40])
def test_exact_quantiles(spark, partitions):
    rnd = np.random.default_rng(5)
    vals = np.concatenate([rnd.normal(0, 1, 300), np.full(80, 2.5), rnd.exponential(100, 120)])
    df = spark.createDataFrame([(float(v), i % 3) for i, v in enumerate(vals)], "v double, g int")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = quantiles.exact_quantiles(df, "v", probs, ["g"], partitions)
    for g in range(3):
        sub = vals[[i % 3 == g for i in range(len(vals))]]
        for p in probs:
            assert got[(g,)][p] == pytest.approx(float(np.quantile(sub, p)), rel=1e-12, abs=1e-12)


def test_asof_matches_brute_force(spark):
    rnd = random.Random(11)
    names = ["f1", "f2"]
    t0 = datetime(2025, 5, 1)
    log, spine = [], []
    for i in range(300):
        ent = "hot" if i % 2 else f"e{i % 4}"
        ts = t0 + timedelta(days=rnd.randint(0, 9), hours=rnd.choice([0, 2, 2, 13]))
        val = None if i % 9 == 0 else float(rnd.randint(0, 5))
        log.append((f"{ent}_x", ent, rnd.choice(names), val, ts + timedelta(minutes=rnd.randint(0, 2)), ts, "manual"))
    for j in range(120):
        ent = "hot" if j % 2 else f"e{j % 5}"
        spine.append((j, ent, t0 + timedelta(days=rnd.randint(0, 11), hours=rnd.choice([0, 2, 12]))))
    log_df = spark.createDataFrame(log, "feature_id string, entity_id string, feature_name string, feature_value double, "
                                        "created_at timestamp_ntz, feature_ts timestamp_ntz, source string")
    spine_df = spark.createDataFrame(spine, "example_id bigint, customer_id string, as_of_ts timestamp_ntz")
    got = {r["example_id"]: (r["f1"], r["f2"]) for r in asof.asof_features(spine_df, log_df, names).collect()}

    def newest(ent, name, t):
        cands = [r for r in log if r[1] == ent and r[2] == name and r[5] <= t]
        if not cands:
            return None
        best = max(cands, key=lambda r: (r[5], r[4], (r[3] is not None, r[3] or 0)))
        return best[3]
    for ex, ent, t in spine:
        assert got[ex] == (newest(ent, "f1", t), newest(ent, "f2", t)), ex


def test_splits_are_exact_and_stable(spark):
    df = spark.createDataFrame([(f"id{i}", "a" if i % 4 else "b") for i in range(203)], "k string, c string")
    plain = models.seeded_split(df, "k", 0.2, 42)
    assert plain.where(F.col("split") == "test").count() == math.ceil(0.2 * 203)
    again = models.seeded_split(df.repartition(7), "k", 0.2, 42)
    assert _rows(plain, ["k", "split"]) == _rows(again, ["k", "split"])
    strat = models.stratified_split(df, "k", "c", 0.2, 42)
    counts = {(r["c"], r["split"]): r["count"] for r in strat.groupBy("c", "split").count().collect()}
    assert counts[("a", "test")] + counts[("b", "test")] == math.ceil(0.2 * 203)
    for c, n in [("a", 152), ("b", 51)]:
        assert abs(counts[(c, "test")] - 0.2 * n) < 1
    assert models.allocate_test_counts({"a": 10, "b": 1}, 0.2) is None


def test_medians_of_a_customer_spread_over_parts(spark):
    rows = [("hot", i * 37 % 211 / 4, date(2025, 1, 1)) for i in range(900)] + [("odd", 3.0, None), ("odd", None, None), ("none", None, None), (None, 1.0, None), (None, 2.0, None)]
    found = aggregates.purchase_profile(spark.createDataFrame(rows, "customer_id string, sale_amount double, purchase_date date"), parts=6)
    want = {}
    for customer in {row[0] for row in rows}:
        amounts = [x for c, x, _ in rows if c == customer and x is not None]
        want[customer] = statistics.median(amounts) if amounts else None
    assert {row.customer_id: row.median_amount for row in found.collect()} == want
