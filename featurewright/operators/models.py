"""Training-set assembly, seeded splits, forest pipelines and scoring.

Fitted state -- imputation medians, scaler statistics, label codes and the
predictor order -- lives next to the forest: scaling is a ``SQLTransformer``
with the fitted constants written into its statement, so the saved
``PipelineModel`` reloads without custom classes, and the remaining
parameters are saved as JSON beside it.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.operators.quantiles import exact_column_medians
from featurewright.operators.ranking import global_positions
from featurewright.operators.transforms import fit_scaler


class TrainingDataError(ValueError):
    """Raised when the store cannot yield a usable training set."""


# ---- matrix -----------------------------------------------------------------

def numeric_columns(df: DataFrame, exclude: list[str]) -> list[str]:
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    return [c for c, t in df.dtypes if c not in exclude and (t in numeric or t.startswith("decimal"))]


def training_rows(matrix: DataFrame, target: str, key: str = "entity_id", min_rows: int = 2) -> tuple[DataFrame, list[str]]:
    """Rows with a target and the numeric predictor columns; raises when unusable."""
    if target not in matrix.columns:
        raise TrainingDataError(f"target column {target!r} is missing")
    predictors = numeric_columns(matrix, [key, target])
    if not predictors:
        raise TrainingDataError("no numeric feature columns")
    rows = matrix.where(F.col(target).isNotNull())
    n = rows.count()
    if n == 0:
        raise TrainingDataError("the feature store holds no rows with a target")
    if n < min_rows:
        raise TrainingDataError(f"only {n} rows with a target; at least {min_rows} are needed")
    return rows, predictors


# ---- splits -----------------------------------------------------------------

def _draw(seed: int, key: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def seeded_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42, out: str = "split") -> DataFrame:
    """Exactly ``ceil(test_size * n)`` rows become 'test'.

    Rows are ordered by a seeded hash of the key (ties by the key) and the
    first ones are the test rows; positions come from a range-partitioned
    global numbering, so the assignment does not depend on partitioning.
    """
    n = df.count()
    n_test = math.ceil(test_size * n)
    pos = global_positions(df, [_draw(seed, key), F.col(key)], "_pos")
    return pos.withColumn(out, F.when(F.col("_pos") < F.lit(n_test), "test").otherwise("train")).drop("_pos")


def allocate_test_counts(class_sizes: dict, test_size: float) -> dict | None:
    """Per-class test counts summing to ``ceil(test_size * n)``, each within 1 of its share.

    Largest remainders get the extra rows.  Returns None when a class has
    fewer than 2 rows or either side would hold fewer rows than classes.
    """
    n = sum(class_sizes.values())
    total = math.ceil(test_size * n)
    k = len(class_sizes)
    if any(v < 2 for v in class_sizes.values()) or total < k or n - total < k:
        return None
    shares = {c: test_size * v for c, v in class_sizes.items()}
    counts = {c: math.floor(s) for c, s in shares.items()}
    rest = total - sum(counts.values())
    for c in sorted(shares, key=lambda c: (-(shares[c] - counts[c]), str(c)))[:rest]:
        counts[c] += 1
    return counts


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Seeded split keeping each class's share; plain split when classes are too small."""
    sizes = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    counts = allocate_test_counts(sizes, test_size)
    if counts is None:
        return seeded_split(df, key, test_size, seed, out)
    order = sorted(sizes, key=lambda c: (c is None, c))
    offsets, running = {}, 0
    for c in order:
        offsets[c] = running
        running += sizes[c]
    pos = global_positions(df, [F.col(label).asc_nulls_last(), _draw(seed, key), F.col(key)], "_pos")
    start = F.lit(None).cast("long")
    cut = F.lit(None).cast("long")
    for c in order:
        is_c = F.col(label).isNull() if c is None else (F.col(label) == F.lit(c))
        start = F.when(is_c, F.lit(offsets[c])).otherwise(start)
        cut = F.when(is_c, F.lit(counts[c])).otherwise(cut)
    return pos.withColumn(out, F.when(F.col("_pos") - start < cut, "test").otherwise("train")).drop("_pos")


# ---- models -----------------------------------------------------------------

@dataclass
class ModelBundle:
    """A fitted forest pipeline with everything needed to serve it."""
    pipeline: PipelineModel
    predictors: list[str]
    target: str
    medians: dict[str, float | None]
    mean: dict[str, float | None]
    std: dict[str, float | None]
    labels: list[str] = field(default_factory=list)
    task: str = "regression"

    def params(self) -> dict:
        return {"predictors": self.predictors, "target": self.target, "medians": self.medians,
                "mean": self.mean, "std": self.std, "labels": self.labels, "task": self.task}

    def save(self, spark, path: str) -> None:
        """Save the pipeline and its parameters under ``path``."""
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        (spark.createDataFrame([(json.dumps(self.params()),)], "params string")
         .coalesce(1).write.mode("overwrite").json(f"{path}/params"))

    @classmethod
    def load(cls, spark, path: str) -> "ModelBundle":
        params = json.loads(spark.read.json(f"{path}/params").first()["params"])
        return cls(PipelineModel.load(f"{path}/pipeline"), **params)

    def importances(self, spark) -> DataFrame:
        """(feature, importance) of the forest, highest first."""
        forest = self.pipeline.stages[-1]
        values = forest.featureImportances.toArray().tolist()
        rows = [(f, float(v)) for f, v in zip(self.predictors, values)]
        return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.col("importance").desc(),
                                                                                          F.col("feature"))


def fill_constants(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(v if v is not None else 0.0))
                           for c, v in values.items()})


def _scaler_stage(predictors, mean, std) -> SQLTransformer:
    exprs = []
    for c in predictors:
        m, s = mean.get(c), std.get(c)
        if m is None or not s:
            exprs.append(f"CAST(0.0 AS DOUBLE) AS `_s_{c}`")
        else:
            exprs.append(f"(CAST(`{c}` AS DOUBLE) - {m!r}) / {s!r} AS `_s_{c}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def fit_forest(train: DataFrame, predictors: list[str], target: str, task: str = "regression",
               num_trees: int = 100, max_depth: int = 10, seed: int = 42, labels: list[str] | None = None) -> ModelBundle:
    """Fit medians and population scaling on ``train``, then a random forest.

    For classification ``target`` must already hold label codes (doubles).
    """
    medians = exact_column_medians(train, predictors)
    filled = fill_constants(train, medians)
    stats = fit_scaler(filled, predictors, ddof=0)
    assembler = VectorAssembler(inputCols=[f"_s_{c}" for c in predictors], outputCol="_features")
    if task == "regression":
        forest = RandomForestRegressor(featuresCol="_features", labelCol=target, predictionCol="prediction",
                                       numTrees=num_trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="all")
    else:
        forest = RandomForestClassifier(featuresCol="_features", labelCol=target, predictionCol="prediction",
                                        numTrees=num_trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="sqrt")
    pipeline = Pipeline(stages=[_scaler_stage(predictors, stats.mean, stats.std), assembler, forest])
    model = pipeline.fit(filled.select(*predictors, F.col(target).cast("double").alias(target)))
    return ModelBundle(model, predictors, target, medians, stats.mean, stats.std, labels or [], task)


def predict(bundle: ModelBundle, rows: DataFrame, fill: str = "median") -> DataFrame:
    """Score rows: align predictors, fill gaps (fitted medians, or 0.0 as at serving), scale, predict."""
    aligned = align_features(rows, bundle.predictors, keep=[c for c in rows.columns if c not in bundle.predictors],
                             fill_value=None)
    values = bundle.medians if fill == "median" else {c: 0.0 for c in bundle.predictors}
    scored = bundle.pipeline.transform(fill_constants(aligned, values))
    drop = [c for c in scored.columns if c.startswith("_s_") or c in ("_features", "rawPrediction", "probability")]
    return scored.drop(*drop)


def align_features(df: DataFrame, columns: list[str], keep: list[str], fill_value: float | None = 0.0) -> DataFrame:
    """Columns in training order: numeric values as doubles, non-numeric values
    NULL, absent columns NULL; then ``fill_value`` (when given) replaces NULL."""
    present = dict(df.dtypes)
    out = [F.col(k) for k in keep]
    for c in columns:
        if c in present:
            x = F.col(c).try_cast("double") if present[c] == "string" else F.col(c).cast("double")
            x = F.nanvl(x, F.lit(None).cast("double"))
        else:
            x = F.lit(None).cast("double")
        out.append((F.coalesce(x, F.lit(fill_value)) if fill_value is not None else x).alias(c))
    return df.select(*out)


def fit_least_squares(rows: DataFrame, predictors: list[str], target: str) -> tuple[float, list[float]]:
    """Unregularised least-squares intercept and coefficients (normal equations, distributed)."""
    assembled = VectorAssembler(inputCols=predictors, outputCol="_x").transform(
        rows.select(*[F.col(c).cast("double") for c in predictors], F.col(target).cast("double").alias(target)))
    model = LinearRegression(featuresCol="_x", labelCol=target, solver="normal", regParam=0.0,
                             elasticNetParam=0.0, fitIntercept=True, standardization=False).fit(assembled)
    return float(model.intercept), [float(v) for v in model.coefficients.toArray()]


def gaussian_noise(key: str, seed: int, sd: float) -> Column:
    """Normal noise N(0, sd) reproducible from ``seed`` and the key (Box-Muller)."""
    two52 = float(2 ** 52)
    u1 = (F.pmod(F.xxhash64(F.lit(seed), F.lit(1), F.col(key)), F.lit(2 ** 52)).cast("double") + 0.5) / two52
    u2 = (F.pmod(F.xxhash64(F.lit(seed), F.lit(2), F.col(key)), F.lit(2 ** 52)).cast("double") + 0.5) / two52
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2) * F.lit(sd)
