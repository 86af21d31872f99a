"""Model jobs: training matrix, splits, forests, scoring, metrics and selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright import session as S
from featurewright.operators import latest, metrics, models, selection
from featurewright.operators.quantiles import exact_column_medians
from featurewright.operators.transforms import median_split_label
from featurewright.schemas import FEATURE_NAMES
from featurewright.sources import tables
from featurewright.sources.store import FeatureStore

TARGET = "avg_tx_amount_30d"
PREDICTORS = [n for n in FEATURE_NAMES if n != TARGET]
SPINE_CUTOFF = "2025-10-01 00:00:00"


def _store(spark, store_dir):
    return FeatureStore(spark, store_dir) if store_dir else FeatureStore.fresh(spark, "models")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest wide matrix of the eight standard features, one row per entity."""
    return latest.latest_wide(tables.feature_log(spark, data_dir), FEATURE_NAMES)


def _materialised(df: DataFrame) -> DataFrame:
    """Cut lineage into the shared checkpoint folder before repeated passes."""
    S.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def training_matrix(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Entity, target and the other features for every entity with a target; fails when unusable."""
    rows, predictors = models.training_rows(feature_matrix(spark, data_dir), target)
    return rows.select("entity_id", target, *predictors)


_MATRIX_SQL_NAMES = ", ".join(FEATURE_NAMES)


def train_test_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded holdout of entities with a target: exactly ceil(test_size * n) test rows."""
    rows, _ = models.training_rows(feature_matrix(spark, data_dir), TARGET)
    return models.seeded_split(rows.select("entity_id"), "entity_id", test_size, seed)


def stratified_split(spark: SparkSession, data_dir: str, as_of: str = "2025-10-01 00:00:00",
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Class-preserving seeded holdout of the High/Low Value customers."""
    from featurewright.plans.transactions import median_split_label as labels
    labelled = labels(spark, data_dir, as_of).select("customer_id", "high_value_customer")
    return models.stratified_split(_materialised(labelled), "customer_id", "high_value_customer", test_size, seed)


def _split_matrix(spark, data_dir, test_size, seed):
    rows, predictors = models.training_rows(feature_matrix(spark, data_dir), TARGET)
    rows = _materialised(rows)
    return models.seeded_split(rows, "entity_id", test_size, seed), predictors  # a split is stored as it is numbered


def train_regression(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42,
                     num_trees: int = 100, max_depth: int = 10):
    """Fit the regression forest; returns (bundle, scored rows with a split column)."""
    split, predictors = _split_matrix(spark, data_dir, test_size, seed)
    train = split.where(F.col("split") == "train")
    bundle = models.fit_forest(train, predictors, TARGET, "regression", num_trees, max_depth, seed)
    scored = models.predict(bundle, split)
    return bundle, scored


def train_regressor(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Train the 100-tree regression forest; returns RMSE and R squared per split.

    Saves the pipeline (scaler and forest), medians and column order together,
    and the feature importances as a table.
    """
    bundle, scored = train_regression(spark, data_dir)
    store = _store(spark, store_dir)
    bundle.save(spark, store.path("models/regressor"))
    bundle.importances(spark).write.mode("overwrite").parquet(store.path("models/regressor_importances"))
    return metrics.regression_metrics(scored, TARGET, "prediction", "split")


def feature_importance(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Importance of each predictor in the store's regression forest, highest first; trained first if there is none."""
    store = _store(spark, store_dir)
    path = store.path("models/regressor_importances")
    if not S.path_exists(spark, f"{path}/_SUCCESS"):
        train_regressor(spark, data_dir, store.location)
    return spark.read.parquet(path).orderBy(F.desc("importance"), "feature")


def batch_predict(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Score every entity's latest features with the regression forest (0.0 for gaps, as at serving)."""
    store = _store(spark, store_dir)
    path = store.path("models/regressor")
    if S.path_exists(spark, f"{path}/params/_SUCCESS"):
        bundle = models.ModelBundle.load(spark, path)
    else:
        bundle, _ = train_regression(spark, data_dir)
        bundle.save(spark, path)
    matrix = feature_matrix(spark, data_dir)
    return models.predict(bundle, matrix, fill="zero").select("entity_id", "prediction")


def train_classifier(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42,
                     num_trees: int = 100, max_depth: int = 10, store_dir: str | None = None) -> DataFrame:
    """Train the High/Low Value forest with a stratified split; accuracy per split."""
    path = _store(spark, store_dir).path("models/classifier")
    bundle, split = train_classification(spark, data_dir, path, test_size, seed, num_trees, max_depth)
    return metrics.accuracy(models.predict(bundle, split), "label_code", "prediction", "split")


def train_classification(spark: SparkSession, data_dir: str, path: str, test_size: float = 0.2, seed: int = 42,
                         num_trees: int = 100, max_depth: int = 10):
    """Fit the High/Low Value forest and save it under ``path``; returns (bundle, labelled rows with a split column).

    The label comes from the target's exact median and its source column is
    left out of the predictors; labels are coded alphabetically and the
    mapping is saved with the model.
    """
    rows, predictors = models.training_rows(feature_matrix(spark, data_dir), TARGET)
    labelled = median_split_label(_materialised(rows), TARGET, "label")
    names = sorted(["High Value", "Low Value"])
    coded = labelled.withColumn("label_code", F.when(F.col("label") == names[0], 0.0).otherwise(1.0))
    split = models.stratified_split(coded, "entity_id", "label", test_size, seed)
    train = split.where(F.col("split") == "train")
    bundle = models.fit_forest(train, predictors, "label_code", "classification", num_trees, max_depth, seed, names)
    bundle.save(spark, path)
    # The saved copy has no training summary, whose DataFrame would go into every scoring task.
    return models.ModelBundle.load(spark, path), split


def classify(bundle: models.ModelBundle, matrix: DataFrame, entity_id: str | None = None) -> DataFrame:
    """Code and label of every entity with a feature value, or of one; gaps count as 0.0.

    Raises ``LookupError`` when the wanted entity has no features.
    """
    known = matrix.where(F.coalesce(*[F.col(name) for name in FEATURE_NAMES]).isNotNull())
    if entity_id is not None:
        known = known.where(F.col("entity_id") == F.lit(entity_id))
        if known.isEmpty():
            raise LookupError(f"no features for entity {entity_id!r}")
    code = F.col("prediction").cast("int")
    label = F.element_at(F.array(*[F.lit(name) for name in bundle.labels]), code + 1)
    return models.predict(bundle, known, fill="zero").select(
        "entity_id", code.alias("predicted_code"), label.alias("predicted_label"))


def batch_classify(spark: SparkSession, data_dir: str, entity_id: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Score latest features with the saved High/Low Value classifier, trained first if there is none."""
    path = _store(spark, store_dir).path("models/classifier")
    if S.path_exists(spark, f"{path}/params/_SUCCESS"):
        bundle = models.ModelBundle.load(spark, path)
    else:
        bundle, _ = train_classification(spark, data_dir, path)
    return classify(bundle, feature_matrix(spark, data_dir), entity_id)


def align_serving_features(spark: SparkSession, data_dir: str,
                           columns=("tx_count_30d", "high_value_tx_count_30d", "unknown_feature", "promo_share_30d")) -> DataFrame:
    """Latest features in the given training order; gaps and unknown columns are 0.0."""
    return models.align_features(feature_matrix(spark, data_dir), list(columns), ["entity_id"], 0.0)


def noisy_target(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A stand-in regression target: base feature plus seeded Gaussian noise per entity."""
    m = feature_matrix(spark, data_dir)
    kind = (F.when(F.col("avg_tx_amount_30d").isNotNull(), "avg")
            .when(F.col("tx_count_30d").isNotNull(), "count").otherwise("none"))
    target = (F.when(F.col("avg_tx_amount_30d").isNotNull(),
                     F.col("avg_tx_amount_30d") + models.gaussian_noise("entity_id", seed, 10.0))
              .when(F.col("tx_count_30d").isNotNull(),
                    F.lit(50.0) * F.col("tx_count_30d") + models.gaussian_noise("entity_id", seed, 20.0)))
    return m.select("entity_id", kind.alias("kind"), target.alias("target"))


def select_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the target."""
    return selection.correlation(feature_matrix(spark, data_dir), PREDICTORS, TARGET)


def select_by_lasso(spark: SparkSession, data_dir: str, penalty: float = 0.1) -> DataFrame:
    """The predictors that an L1-regularised linear model of the target keeps, with their coefficients."""
    rows = _materialised(feature_matrix(spark, data_dir).where(F.col(TARGET).isNotNull()))
    filled = models.fill_constants(rows, exact_column_medians(rows, PREDICTORS))
    coefficients = selection.lasso(filled, PREDICTORS, TARGET, penalty)
    return spark.createDataFrame([(c, b, int(b != 0)) for c, b in coefficients.items()], "feature string, coefficient double, selected int")


def select_by_model(spark: SparkSession, data_dir: str, keep: int = 3, num_trees: int = 100,
                    max_depth: int = 10, seed: int = 42) -> DataFrame:
    """Recursive feature elimination with forests until ``keep`` predictors remain."""
    rows, predictors = models.training_rows(feature_matrix(spark, data_dir), TARGET)
    rows = _materialised(models.fill_constants(rows, exact_column_medians(rows, predictors)))
    current = list(predictors)
    while True:
        bundle = models.fit_forest(rows, current, TARGET, "regression", num_trees, max_depth, seed)
        imps = dict(zip(current, bundle.pipeline.stages[-1].featureImportances.toArray().tolist()))
        if len(current) <= keep:
            break
        weakest = min(current, key=lambda c: (imps[c], c))
        current.remove(weakest)
    return spark.createDataFrame([(c, float(imps[c])) for c in current], "feature string, final_importance double")


# ---- spine-based evaluation ----------------------------------------------------

def _rule_predictions(spark, data_dir, cutoff=SPINE_CUTOFF):
    s = tables.training_spine(spark, data_dir).where(F.col("label_class").isNotNull() & F.col("label_value").isNotNull())
    return s.select(F.col("label_class").alias("y"),
                    F.when(F.col("label_value") >= 500, "active").otherwise("churned").alias("p"),
                    F.when(F.col("as_of_ts") < F.lit(cutoff).cast("timestamp_ntz"), "train").otherwise("test").alias("split"))


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct rule-based class predictions per split."""
    return metrics.accuracy(_rule_predictions(spark, data_dir), "y", "p", "split")


_RULE_SQL = """
SELECT label_class AS y, CASE WHEN label_value >= 500 THEN 'active' ELSE 'churned' END AS p,
       CASE WHEN as_of_ts < TIMESTAMP '2025-10-01 00:00:00' THEN 'train' ELSE 'test' END AS split
FROM training_spine WHERE label_class IS NOT NULL AND label_value IS NOT NULL
"""
ACCURACY_BY_SPLIT_SQL = f"SELECT split, count(*) AS n_rows, avg(CAST(y = p AS DOUBLE)) AS accuracy FROM ({_RULE_SQL}) GROUP BY split"


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class on the test split, plus averages."""
    rows = _rule_predictions(spark, data_dir).where(F.col("split") == "test")
    return metrics.classification_report(rows, "y", "p")


CLASSIFICATION_REPORT_SQL = f"""
WITH r AS (SELECT * FROM ({_RULE_SQL}) WHERE split = 'test'),
     labels AS (SELECT y AS label FROM r UNION SELECT p FROM r),
     c AS (SELECT label,
                  (SELECT count(*) FROM r WHERE y = label AND p = label) AS tp,
                  (SELECT count(*) FROM r WHERE p = label) AS predicted,
                  (SELECT count(*) FROM r WHERE y = label) AS support FROM labels),
     m AS (SELECT label, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
                  CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support FROM c),
     f AS (SELECT label, precision, recall,
                  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
                  support FROM m)
SELECT label, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""


def _matrix_sql() -> str:
    from featurewright.plans.store import GET_LATEST_FEATURES_SQL
    return GET_LATEST_FEATURES_SQL


TRAINING_MATRIX_SQL = (f"SELECT entity_id, {_MATRIX_SQL_NAMES} FROM ({_matrix_sql()}) WHERE {TARGET} IS NOT NULL")

ALIGN_SERVING_FEATURES_SQL = (
    "SELECT entity_id, coalesce(tx_count_30d, 0.0) AS tx_count_30d, "
    "coalesce(high_value_tx_count_30d, 0.0) AS high_value_tx_count_30d, 0.0 AS unknown_feature, "
    f"coalesce(promo_share_30d, 0.0) AS promo_share_30d FROM ({_matrix_sql()})")

SELECT_BY_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NOT NULL AND {TARGET} IS NOT NULL) AS n_pairs, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND {TARGET} IS NOT NULL) >= 2 "
    f"AND stddev_samp({c}) FILTER (WHERE {TARGET} IS NOT NULL) > 0 "
    f"AND stddev_samp({TARGET}) FILTER (WHERE {c} IS NOT NULL) > 0 THEN corr({c}, {TARGET}) END AS correlation "
    f"FROM ({_matrix_sql()})" for c in PREDICTORS)
