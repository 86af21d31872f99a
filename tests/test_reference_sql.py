"""Every job with reference SQL returns the same rows as that SQL, on the small
tables and on the copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from featurewright.plans import profiles, snapshots, store, transactions
from tests.oracle import assert_matches
ORDERED = {"daily_aggregates", "entity_features_long", "star_join", "top_k_entities"}


@pytest.mark.parametrize("job", ["rolling_time_window", "calendar_features", "customer_agg_30d", "backfill_daily_features"])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, job):
    data_dir = os.path.join(data_root, "odd")
    mod = transactions if hasattr(transactions, job) else store
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_matches(getattr(mod, job)(spark, data_dir), getattr(mod, job.upper() + "_SQL"), data_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
