"""Feature store jobs: build, refresh, retrieval, statistics and audits."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from featurewright import session as S
from featurewright.functions.values import ntz, to_datetime
from featurewright.operators import aggregates, asof, cleaning, featurelog, latest, monitoring, ranking
from featurewright.operators.transforms import apply_fill, fit_medians
from featurewright.schemas import AGG_30D_FEATURES, FEATURE_NAMES
from featurewright.sources import tables
from featurewright.sources.store import CLEANED, LOG, RAW, FeatureStore

AS_OF = "2025-10-01 00:00:00"
SOURCE_AGG = "sql_agg_30d"


def _store(spark: SparkSession, store_dir: str | None, base_log: DataFrame | None = None) -> FeatureStore:
    if store_dir:
        return FeatureStore(spark, store_dir, base_log)
    store = FeatureStore.fresh(spark)
    store.base_log = base_log
    return store


# ---- shared reference SQL ------------------------------------------------------

_LATEST_SQL = """
  SELECT entity_id, feature_name, fv AS feature_value, feature_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, feature_name
                                 ORDER BY feature_ts DESC NULLS LAST, created_at DESC NULLS LAST, fv DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN isnan(feature_value) THEN NULL ELSE feature_value END AS fv FROM feature_log {where}))
  WHERE rn = 1"""


def _wide_sql(where: str = "", names=FEATURE_NAMES) -> str:
    cells = ", ".join(f"max(CASE WHEN feature_name = '{n}' THEN feature_value END) AS {n}" for n in names)
    any_value = " OR ".join(f"{n} IS NOT NULL" for n in names)
    return (f"SELECT * FROM (SELECT entity_id, {cells} FROM ({_LATEST_SQL.format(where=where)}) "
            f"WHERE entity_id IS NOT NULL GROUP BY entity_id) WHERE {any_value}")


# ---- retrieval -----------------------------------------------------------------

def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored value of every (entity, feature) in the log."""
    return latest.latest_features(tables.feature_log(spark, data_dir))


LATEST_FEATURES_SQL = _LATEST_SQL.format(where="")


def get_latest_features(spark: SparkSession, data_dir: str, entity_ids=None) -> DataFrame:
    """Wide matrix of the newest values: one row per entity, one column per standard feature."""
    return latest.latest_wide(tables.feature_log(spark, data_dir), FEATURE_NAMES, entity_ids)


GET_LATEST_FEATURES_SQL = _wide_sql()


def features_for_training(spark: SparkSession, data_dir: str,
                          feature_columns=("tx_count_30d", "avg_tx_amount_30d", "unknown_feature"),
                          filters=None) -> DataFrame:
    """Latest wide matrix narrowed to the requested columns and equality filters.

    Requested names missing from the log are skipped (in request order); the
    log's distinct feature names -- a small vocabulary -- decide which exist.
    """
    if filters is None:
        filters = {"high_value_tx_count_30d": 0}
    log = tables.feature_log(spark, data_dir)
    present = {r[0] for r in log.select("feature_name").distinct().collect() if r[0] is not None}
    wanted = [c for c in feature_columns if c in present]
    tests = {c: v for c, v in filters.items()}
    names = sorted(present)
    extra = [c for c in tests if c in present and c not in wanted]
    wide = latest.latest_wide(log, names, output=wanted + extra)
    for c, v in tests.items():
        wide = wide.where(F.col(c) == F.lit(v)) if c in present else wide.where(F.lit(False))
    return wide.select("entity_id", *wanted)


FEATURES_FOR_TRAINING_SQL = (
    f"SELECT entity_id, tx_count_30d, avg_tx_amount_30d FROM ({_wide_sql()}) WHERE high_value_tx_count_30d = 0")


def point_in_time_features(spark: SparkSession, data_dir: str, entity_id: str = "cust00000000",
                           timestamp: str = "2025-07-01 02:00:30") -> DataFrame:
    """One entity's value of each feature as known at ``timestamp`` (inclusive)."""
    return latest.latest_wide(tables.feature_log(spark, data_dir), FEATURE_NAMES, [entity_id], as_of=timestamp)


POINT_IN_TIME_FEATURES_SQL = _wide_sql(
    "WHERE entity_id = 'cust00000000' AND feature_ts <= TIMESTAMP '2025-07-01 02:00:30'")


def entity_features_long(spark: SparkSession, data_dir: str, entity_id: str = "cust00000000") -> DataFrame:
    """All latest rows of one entity, sorted by feature name."""
    return latest.entity_features_long(tables.feature_log(spark, data_dir), entity_id)


ENTITY_FEATURES_LONG_SQL = (_LATEST_SQL.format(where="WHERE entity_id = 'cust00000000'")
                            + " ORDER BY feature_name")


# ---- statistics ----------------------------------------------------------------

def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the latest non-NULL values."""
    return monitoring.feature_statistics(tables.feature_log(spark, data_dir))


FEATURE_STATISTICS_SQL = f"""
SELECT count(DISTINCT entity_id) AS total_entities, count(*) AS total_features,
       count(DISTINCT feature_name) AS unique_feature_names, avg(feature_value) AS avg_feature_value,
       min(feature_value) AS min_feature_value, max(feature_value) AS max_feature_value,
       stddev_samp(feature_value) AS std_feature_value
FROM ({_LATEST_SQL.format(where="")}) WHERE entity_id IS NOT NULL AND feature_value IS NOT NULL
"""


def feature_statistics_at(spark: SparkSession, data_dir: str, at: str = AS_OF) -> DataFrame:
    """The summary as it was at ``at``: one row per feature name, and one without a name for all.

    Only rows that were written by then count, so later backfills change nothing.
    """
    log = tables.feature_log(spark, data_dir).where((F.col("feature_ts") <= ntz(at)) & (F.col("created_at") <= ntz(at)))
    named = monitoring.feature_statistics(log, by_feature=True).withColumn("unique_feature_names", F.lit(1).cast("long"))
    pooled = monitoring.feature_statistics(log).withColumn("feature_name", F.lit(None).cast("string"))
    columns = ["feature_name", "total_entities", "total_features", "unique_feature_names", "avg_feature_value", "min_feature_value",
               "max_feature_value", "std_feature_value"]
    return named.select(columns).unionByName(pooled.select(columns))


_SERVED_SQL = _LATEST_SQL.format(where="WHERE feature_ts <= TIMESTAMP '2025-10-01' AND created_at <= TIMESTAMP '2025-10-01'")
FEATURE_STATISTICS_AT_SQL = f"""
SELECT feature_name, count(DISTINCT entity_id) AS total_entities, count(*) AS total_features,
       count(DISTINCT feature_name) AS unique_feature_names, avg(feature_value) AS avg_feature_value,
       min(feature_value) AS min_feature_value, max(feature_value) AS max_feature_value,
       stddev_samp(feature_value) AS std_feature_value
FROM ({_SERVED_SQL}) WHERE entity_id IS NOT NULL AND feature_value IS NOT NULL
GROUP BY GROUPING SETS ((feature_name), ())
"""


def feature_statistics_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary, one row per feature name."""
    return monitoring.feature_statistics(tables.feature_log(spark, data_dir), by_feature=True)


FEATURE_STATISTICS_BY_FEATURE_SQL = f"""
SELECT feature_name, count(DISTINCT entity_id) AS total_entities, count(*) AS total_features,
       avg(feature_value) AS avg_feature_value, min(feature_value) AS min_feature_value,
       max(feature_value) AS max_feature_value, stddev_samp(feature_value) AS std_feature_value
FROM ({_LATEST_SQL.format(where="")}) WHERE entity_id IS NOT NULL AND feature_value IS NOT NULL
GROUP BY feature_name
"""


def count_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct entities with features in the log."""
    return monitoring.count_entities(tables.feature_log(spark, data_dir))


COUNT_ENTITIES_SQL = "SELECT count(DISTINCT entity_id) AS customer_count FROM feature_log"


def top_k_entities(spark: SparkSession, data_dir: str, feature: str = "total_spent_365d", k: int = 10) -> DataFrame:
    """The k entities with the highest latest value of one feature."""
    rows = (monitoring.live_latest(tables.feature_log(spark, data_dir).where(F.col("feature_name") == F.lit(feature)))
            .select("entity_id", "feature_value"))
    return ranking.top_k(rows, "feature_value", k, ["entity_id"]).select("rank", "entity_id", "feature_value")


TOP_K_ENTITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY feature_value DESC, entity_id) AS INTEGER) AS rank, entity_id, feature_value
FROM ({_LATEST_SQL.format(where="WHERE feature_name = 'total_spent_365d'")})
WHERE entity_id IS NOT NULL AND feature_value IS NOT NULL
ORDER BY feature_value DESC, entity_id LIMIT 10
"""


def feature_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, invalid, unknown-name and duplicate counts over all log rows."""
    return monitoring.feature_quality(tables.feature_log(spark, data_dir), FEATURE_NAMES)


FEATURE_QUALITY_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE entity_id IS NULL) AS null_entity,
       count(*) FILTER (WHERE feature_value IS NULL OR isnan(feature_value)) AS null_value,
       count(*) FILTER (WHERE feature_value < 0) AS negative_value,
       count(*) FILTER (WHERE feature_name NOT IN ({", ".join(f"'{n}'" for n in FEATURE_NAMES)})
                        OR feature_name IS NULL) AS unknown_name,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feature_log)) AS duplicate_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT entity_id, feature_name, feature_ts FROM feature_log))
         AS duplicate_versions
FROM feature_log
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each feature's latest values."""
    return monitoring.approx_feature_quantiles(tables.feature_log(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str, t0: str = "2025-06-01 00:00:00",
                  t1: str = "2025-10-01 00:00:00") -> DataFrame:
    """Mean shift and population stability index per feature between two moments."""
    return monitoring.feature_drift(tables.feature_log(spark, data_dir), t0, t1)


def _drift_snapshot_sql(t: str) -> str:
    return (f"SELECT feature_name, feature_value FROM ({_LATEST_SQL.format(where=f'WHERE feature_ts <= TIMESTAMP {t!r}')}) "
            "WHERE entity_id IS NOT NULL AND feature_value IS NOT NULL")


FEATURE_DRIFT_SQL = f"""
WITH s0 AS ({_drift_snapshot_sql('2025-06-01 00:00:00')}),
     s1 AS ({_drift_snapshot_sql('2025-10-01 00:00:00')}),
     edges AS (SELECT feature_name, quantile_cont(feature_value, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) AS e
               FROM s0 GROUP BY feature_name),
     binned AS (SELECT 0 AS snap, s0.feature_name, s0.feature_value,
                       1 + len(list_filter(e, x -> x <= s0.feature_value)) AS bin
                FROM s0 JOIN edges USING (feature_name)
                UNION ALL
                SELECT 1, s1.feature_name, s1.feature_value, 1 + len(list_filter(e, x -> x <= s1.feature_value))
                FROM s1 JOIN edges USING (feature_name)),
     tot AS (SELECT feature_name, snap, count(*) AS n, avg(feature_value) AS m FROM binned GROUP BY ALL),
     cnt AS (SELECT feature_name, snap, bin, count(*) AS c FROM binned GROUP BY ALL),
     grid AS (SELECT feature_name, unnest(range(1, 11)) AS bin FROM (SELECT DISTINCT feature_name FROM tot)),
     sh AS (SELECT g.feature_name, g.bin,
                   greatest(coalesce((SELECT c FROM cnt WHERE cnt.feature_name = g.feature_name AND cnt.bin = g.bin AND snap = 0), 0)
                            / (SELECT n FROM tot WHERE tot.feature_name = g.feature_name AND snap = 0), 1e-6) AS s0,
                   greatest(coalesce((SELECT c FROM cnt WHERE cnt.feature_name = g.feature_name AND cnt.bin = g.bin AND snap = 1), 0)
                            / (SELECT n FROM tot WHERE tot.feature_name = g.feature_name AND snap = 1), 1e-6) AS s1
            FROM grid g)
SELECT t0.feature_name, t0.m AS mean_t0, t1.m AS mean_t1, t1.m - t0.m AS mean_shift,
       (SELECT sum((s1 - s0) * ln(s1 / s0)) FROM sh WHERE sh.feature_name = t0.feature_name) AS psi
FROM tot t0 JOIN tot t1 ON t0.feature_name = t1.feature_name AND t0.snap = 0 AND t1.snap = 1
""".replace("x -> x", "lambda x: x")


# ---- point-in-time joins -------------------------------------------------------

def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spine row with the feature values known at its time."""
    spine = tables.training_spine(spark, data_dir).select("example_id", "customer_id", "as_of_ts")
    return asof.asof_features(spine, tables.feature_log(spark, data_dir), FEATURE_NAMES)


def _asof_sql(select_extra: str = "", where: str = "") -> str:
    cells = ", ".join(
        f"(SELECT fv FROM v WHERE v.entity_id = s.customer_id AND v.feature_name = '{n}' AND v.feature_ts <= s.as_of_ts "
        f"ORDER BY feature_ts DESC NULLS LAST, created_at DESC NULLS LAST, fv DESC NULLS LAST LIMIT 1) AS {n}"
        for n in FEATURE_NAMES)
    return (f"WITH v AS (SELECT *, CASE WHEN isnan(feature_value) THEN NULL ELSE feature_value END AS fv FROM feature_log) "
            f"SELECT s.example_id, s.customer_id, s.as_of_ts, {cells}{select_extra} FROM training_spine s {where}")


ASOF_JOIN_SQL = _asof_sql()


def point_in_time_training_set(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Leakage-free labelled training set: as-of features per example, medians filled.

    Medians are exact and fitted on the labelled rows; the set is written as a
    table and returned from it.
    """
    spine = tables.training_spine(spark, data_dir).where(F.col("label_value").isNotNull())
    rows = asof.asof_features(spine, tables.feature_log(spark, data_dir), FEATURE_NAMES)
    S.ensure_checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)
    filled = apply_fill(rows, fit_medians(rows, FEATURE_NAMES))
    out = filled.select("example_id", "customer_id", "as_of_ts", *FEATURE_NAMES, "label_value", "label_class")
    store = _store(spark, store_dir)
    out.write.mode("overwrite").parquet(store.path("training_set"))
    return store.read("training_set")


POINT_IN_TIME_TRAINING_SET_SQL = (
    "WITH a AS (" + _asof_sql(", s.label_value, s.label_class", "WHERE s.label_value IS NOT NULL") + ") "
    "SELECT example_id, customer_id, as_of_ts, "
    + ", ".join(f"coalesce({n}, (SELECT median({n}) FROM a)) AS {n}" for n in FEATURE_NAMES)
    + ", label_value, label_class FROM a")


# ---- build, refresh, backfill ---------------------------------------------------

def build_store(store: FeatureStore, raw: DataFrame, as_of: str | datetime, overwrite: bool = False,
                created_at: datetime | None = None) -> DataFrame:
    """Clean, aggregate at ``as_of``, unpivot into the log; returns the appended rows.

    Refuses to replace an existing log unless ``overwrite``.  Registers the
    ``customer_agg_30d`` and ``latest_features`` views and writes an audit.
    """
    created_at = created_at or S.write_time()
    store.create_log(overwrite=overwrite)
    store.write_cleaned(cleaning.clean_transactions(raw))
    cleaned = store.cleaned()
    agg = aggregates.customer_agg_30d(cleaned.select("customer_id", "transaction_ts", "amount_filled",
                                                     "high_value_flag"), as_of)
    agg.createOrReplaceTempView("customer_agg_30d")
    store.append_log(featurelog.unpivot_features(agg, AGG_30D_FEATURES, as_of, created_at, SOURCE_AGG))
    latest.latest_features(store.log()).createOrReplaceTempView("latest_features")
    store_audit(store).write.mode("overwrite").parquet(store.path("audit"))
    return store.own_log().where(F.col("created_at") == F.lit(created_at.isoformat(sep=" ")).cast("timestamp_ntz"))


def store_audit(store: FeatureStore) -> DataFrame:
    """(name, kind, exists, row_count) for the store's tables and views.

    A view counts only if it reads this store, not another of the session.
    """
    spark = store.spark
    rows = []
    for name, kind in [(RAW, "table"), (CLEANED, "table"), ("customer_agg_30d", "view"), (LOG, "table"),
                       ("latest_features", "view")]:
        if kind == "view":
            files = spark.table(name).inputFiles() if spark.catalog.tableExists(name) else None
            exists = files is not None and (not files or any(S.local_path(store.location) in file for file in files))
            count = spark.table(name).count() if exists else None
        else:
            exists = store.exists(name)
            count = {RAW: store.raw, CLEANED: store.cleaned, LOG: store.log}[name]().count() if exists else None
        rows.append((name, kind, exists, count))
    return spark.createDataFrame(rows, "name string, kind string, exists boolean, row_count bigint")


def build_feature_store(spark: SparkSession, data_dir: str, as_of: str = AS_OF, store_dir: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """Build a store from raw transactions; returns the log rows it appended."""
    store = _store(spark, store_dir)
    return build_store(store, tables.transactions(spark, data_dir), as_of, overwrite)


def verify_store(spark: SparkSession, data_dir: str, as_of: str = AS_OF, store_dir: str | None = None) -> DataFrame:
    """Build on an empty location, then audit which objects exist and their row counts."""
    store = _store(spark, store_dir)
    raw = tables.transactions(spark, data_dir)
    store.write_raw_batch(raw, "initial")
    build_store(store, store.raw(), as_of)
    return store.read("audit")


VERIFY_STORE_SQL = """
WITH c AS (SELECT * FROM customer_transactions WHERE transaction_ts IS NOT NULL),
     a AS (SELECT customer_id FROM c WHERE transaction_ts >= TIMESTAMP '2025-09-01 00:00:00'
                                      AND transaction_ts <= TIMESTAMP '2025-10-01 00:00:00' GROUP BY customer_id)
SELECT * FROM (VALUES
  ('customer_transactions', 'table', true, (SELECT count(*) FROM customer_transactions)),
  ('tx_cleaned', 'table', true, (SELECT count(*) FROM c)),
  ('customer_agg_30d', 'view', true, (SELECT count(*) FROM a)),
  ('feature_store', 'table', true, (SELECT 3 * count(*) FROM a WHERE customer_id IS NOT NULL)),
  ('latest_features', 'view', true, (SELECT 3 * count(*) FROM a WHERE customer_id IS NOT NULL))
) AS t(name, kind, "exists", row_count)
"""


def refresh_store(store: FeatureStore, as_of: str | datetime, features=("avg_tx_amount_30d",),
                  within: timedelta = timedelta(hours=1), created_at: datetime | None = None,
                  measures: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Append fresh 30-day features for entities not written within ``within``.

    Reads the log's recent dates, and the store's cleaned table unless given
    cleaned ``measures``; returns the appended rows and their count (taken from an observation of the write, so the log growing
    under the plan cannot change it).  Errors propagate.
    """
    created_at = created_at or S.write_time()
    names = list(features)
    if measures is None:
        measures = store.cleaned().select("customer_id", "transaction_ts", "amount_filled", "high_value_flag")
    agg = aggregates.customer_agg_30d(measures, as_of)
    candidates = featurelog.unpivot_features(agg, names, as_of, created_at, SOURCE_AGG)
    log = store.log(since=to_datetime(as_of) - within)
    fresh = featurelog.skip_fresh(candidates, log, names, as_of, within)
    obs = Observation("refresh")
    store.append_log(fresh.observe(obs, F.count(F.lit(1)).alias("rows")))
    added = int(obs.get["rows"])
    stamp = F.lit(created_at.isoformat(sep=" ")).cast("timestamp_ntz")
    appended = store.own_log(since=to_datetime(as_of)).where((F.col("created_at") == stamp) & (F.col("source") == F.lit(SOURCE_AGG)))
    return appended, added


def refresh_features(spark: SparkSession, data_dir: str, as_of: str = "2025-10-01 02:30:00",
                     store_dir: str | None = None) -> DataFrame:
    """Refresh stale 30-day averages over the given transactions and log; returns appended rows."""
    store = _store(spark, store_dir, base_log=tables.feature_log(spark, data_dir))
    appended, _ = refresh_store(store, as_of, measures=cleaning.cleaned_measures(tables.transactions(spark, data_dir)))
    return appended


def refresh_data(spark: SparkSession, data_dir: str, batch_start: str = "2025-10-01 00:00:00",
                 batch_end: str = "2025-10-02 00:00:00", as_of: str = "2025-10-02 00:00:00",
                 store_dir: str | None = None) -> DataFrame:
    """Daily refresh: append and clean the day's batch, refresh averages, count entities.

    The raw and cleaned tables are partitioned by batch id, so re-running the
    same day replaces its batch and leaves all others as they are.
    """
    store = _store(spark, store_dir, base_log=tables.feature_log(spark, data_dir))
    raw = tables.transactions(spark, data_dir)
    start, end = F.lit(batch_start).cast("timestamp_ntz"), F.lit(batch_end).cast("timestamp_ntz")
    if not store.has_batch(RAW, "initial"):
        store.write_raw_batch(raw.where(F.col("loaded_at") < start), "initial")
    for earlier in store.raw_batches():
        if not store.has_batch(CLEANED, earlier):
            store.write_batch(cleaning.clean_transactions(store.batch(RAW, earlier)), CLEANED, earlier)
    batch_id = to_datetime(batch_start).strftime("%Y%m%dT%H%M%S")
    store.write_raw_batch(raw.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end)), batch_id)
    store.write_batch(cleaning.clean_transactions(store.batch(RAW, batch_id)), CLEANED, batch_id)
    appended, _ = refresh_store(store, as_of)
    monitoring.count_entities(store.log()).write.mode("overwrite").parquet(store.path("entity_count"))
    return appended


def backfill_daily_features(spark: SparkSession, data_dir: str, start: str = "2025-09-01",
                            end: str = "2025-09-30", store_dir: str | None = None) -> DataFrame:
    """Compute the three 30-day features at every midnight from start to end and append them.

    Rows already in the log for the same (entity, feature, time, source) are
    not appended again, so a re-run adds nothing.
    """
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    measures = cleaning.cleaned_measures(tables.transactions(spark, data_dir))
    snaps = aggregates.daily_snapshots_30d(measures, days).where(F.col("customer_id").isNotNull())
    rows = (snaps.unpivot(["customer_id", "as_of"], AGG_30D_FEATURES, "feature_name", "feature_value")
            .select(F.col("customer_id").alias("entity_id"), "feature_name", F.col("as_of").alias("feature_ts"),
                    F.col("feature_value").cast("double").alias("feature_value"), F.lit("backfill").alias("source")))
    store = _store(spark, store_dir)
    S.ensure_checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)
    created_at = S.write_time()
    existing = store.own_log().where(F.col("source") == F.lit("backfill")).select(
        "entity_id", "feature_name", "feature_ts", "source")
    new = rows.join(existing, ["entity_id", "feature_name", "feature_ts", "source"], "left_anti")
    suffix = F.when(F.col("feature_name") == "avg_tx_amount_30d", F.lit("_avg_tx_30d")).otherwise(
        F.concat(F.lit("_"), F.col("feature_name")))
    store.append_log(new.select(F.concat("entity_id", suffix).alias("feature_id"), "entity_id", "feature_name",
                                "feature_value", F.lit(created_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("created_at"),
                                "feature_ts", "source"))
    return rows


BACKFILL_DAILY_FEATURES_SQL = """
WITH c AS (SELECT customer_id, transaction_ts,
                  CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS a,
                  CASE WHEN amount >= 100 AND NOT isnan(amount) THEN 1 ELSE 0 END AS h
           FROM customer_transactions WHERE transaction_ts IS NOT NULL AND customer_id IS NOT NULL),
     d AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2025-09-01', TIMESTAMP '2025-09-30', INTERVAL 1 DAY)) AS TIMESTAMP) AS as_of),
     g AS (SELECT customer_id, as_of, avg(a) AS avg_tx_amount_30d, CAST(count(*) AS DOUBLE) AS tx_count_30d,
                  CAST(sum(h) AS DOUBLE) AS high_value_tx_count_30d
           FROM c JOIN d ON c.transaction_ts >= d.as_of - INTERVAL 30 DAY AND c.transaction_ts <= d.as_of
           GROUP BY customer_id, as_of)
SELECT customer_id AS entity_id, feature_name, as_of AS feature_ts, feature_value, 'backfill' AS source
FROM g UNPIVOT (feature_value FOR feature_name IN (avg_tx_amount_30d, tx_count_30d, high_value_tx_count_30d))
"""




def latest_30d_features(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each customer's 30-day features as the store would serve them, computed lazily.

    Cleans, aggregates at ``as_of``, unpivots into log rows and reads them back
    as the latest wide matrix -- the whole store round trip as one plan, with
    a single shuffle on the customer key for the aggregate and one for the
    pivot, and nothing written.
    """
    measures = cleaning.cleaned_measures(tables.transactions(spark, data_dir))
    agg = aggregates.customer_agg_30d(measures, as_of)
    rows = featurelog.unpivot_features(agg, AGG_30D_FEATURES, as_of, to_datetime(as_of), SOURCE_AGG)
    return latest.latest_wide(rows, AGG_30D_FEATURES)


LATEST_30D_FEATURES_SQL = f"""
SELECT customer_id AS entity_id, avg(amount_filled) AS avg_tx_amount_30d, CAST(count(*) AS DOUBLE) AS tx_count_30d,
       CAST(sum(high_value_flag) AS DOUBLE) AS high_value_tx_count_30d
FROM (SELECT *, CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount_filled,
             CASE WHEN amount >= 100 AND NOT isnan(amount) THEN 1 ELSE 0 END AS high_value_flag
      FROM customer_transactions WHERE transaction_ts IS NOT NULL)
WHERE transaction_ts >= TIMESTAMP '2025-09-01 00:00:00' AND transaction_ts <= TIMESTAMP '2025-10-01 00:00:00'
  AND customer_id IS NOT NULL
GROUP BY customer_id
"""
