"""Jobs over the customer master and the labelled spine: id features, crossed
and missing-value features, imputation, label codes and selection statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.operators import ranking, selection, transforms
from featurewright.sources import tables
from featurewright.sources.store import FeatureStore

CATEGORICAL = ["customer_segment", "gender", "city"]
PROFILE_ATTRIBUTES = {"segment_missing": "customer_segment", "age_missing": "age", "gender_missing": "gender",
                      "city_missing": "city", "profile_missing": "profile"}


def entity_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer id's zero-based rank in sorted id order."""
    return ranking.dense_codes(tables.profiles(spark, data_dir), "customer_id", "entity_id_numeric")


ENTITY_ORDINAL_SQL = """
SELECT customer_id, CAST(dense_rank() OVER (ORDER BY customer_id) - 1 AS BIGINT) AS entity_id_numeric
FROM customer_profiles
"""


def entity_hash_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable bucket 0..999 of each customer id from its MD5 digest."""
    return tables.profiles(spark, data_dir).select("customer_id", transforms.hash_bucket("customer_id").alias("entity_id_hash"))


ENTITY_HASH_BUCKET_SQL = """
SELECT customer_id, CAST(('0x' || substr(md5(customer_id), 1, 8))::UBIGINT % 1000 AS BIGINT) AS entity_id_hash
FROM customer_profiles
"""


def cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segment crossed with gender, '<null>' standing for a missing part."""
    return tables.profiles(spark, data_dir).select(
        "customer_id", transforms.cross("customer_segment", "gender").alias("segment_x_gender"))


CROSS_FEATURES_SQL = """
SELECT customer_id, coalesce(customer_segment, '<null>') || '|' || coalesce(gender, '<null>') AS segment_x_gender
FROM customer_profiles
"""


def missing_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 columns marking missing profile attributes."""
    return tables.profiles(spark, data_dir).select(
        "customer_id", *[transforms.missing_indicator(c).alias(n) for n, c in PROFILE_ATTRIBUTES.items()])


MISSING_INDICATOR_SQL = ("SELECT customer_id, "
                         + ", ".join(f"CAST({c} IS NULL AS INTEGER) AS {n}" for n, c in PROFILE_ATTRIBUTES.items())
                         + " FROM customer_profiles")


def impute_mean_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age filled with its mean, segment filled with its most frequent value."""
    p = tables.profiles(spark, data_dir)
    mean_age = transforms.fit_mean(p, "age")
    mode = transforms.fit_mode(p, "customer_segment")
    age = F.col("age").cast("double")
    return p.select("customer_id",
                    (F.coalesce(age, F.lit(mean_age)) if mean_age is not None else age).alias("age_filled"),
                    F.coalesce(F.col("customer_segment"), F.lit(mode)).alias("segment_filled"))


IMPUTE_MEAN_MODE_SQL = """
SELECT customer_id, coalesce(CAST(age AS DOUBLE), (SELECT avg(age) FROM customer_profiles)) AS age_filled,
       coalesce(customer_segment, (SELECT customer_segment FROM customer_profiles WHERE customer_segment IS NOT NULL
                                   GROUP BY customer_segment ORDER BY count(*) DESC, customer_segment LIMIT 1))
         AS segment_filled
FROM customer_profiles
"""


def label_encode(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Class labels coded 0..k-1 in sorted order; the mapping is saved for scoring."""
    spine = tables.training_spine(spark, data_dir).select("example_id", "label_class")
    mapping = transforms.fit_label_encoding(spine, "label_class")
    store = FeatureStore(spark, store_dir) if store_dir else FeatureStore.fresh(spark, "models")
    mapping.write.mode("overwrite").parquet(store.path("models/label_codes"))
    saved = spark.read.parquet(store.path("models/label_codes"))
    return transforms.apply_label_encoding(spine, saved, "label_class", "label_code").select(
        "example_id", "label_class", "label_code")


LABEL_ENCODE_SQL = """
SELECT example_id, label_class,
       CAST(CASE WHEN label_class IS NOT NULL THEN
         (SELECT count(DISTINCT l2.label_class) FROM training_spine l2 WHERE l2.label_class < s.label_class) END AS INTEGER)
         AS label_code
FROM training_spine s
"""


def _labelled_profiles(spark, data_dir):
    spine = tables.training_spine(spark, data_dir).where(F.col("label_class").isNotNull()).select("customer_id", "label_class")
    return spine.join(tables.profiles(spark, data_dir).select("customer_id", *CATEGORICAL), "customer_id")


def select_by_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square of each categorical customer attribute against the class label."""
    return selection.chi_square(_labelled_profiles(spark, data_dir), CATEGORICAL, "label_class")


def _selection_sql(stat: str) -> str:
    parts = []
    for f in CATEGORICAL:
        parts.append(f"""
SELECT '{f}' AS feature, {stat} FROM (
  SELECT x, y, count(*) AS o, sum(count(*)) OVER (PARTITION BY x) AS r, sum(count(*)) OVER (PARTITION BY y) AS c,
         sum(count(*)) OVER () AS n
  FROM (SELECT p.{f} AS x, s.label_class AS y FROM training_spine s JOIN customer_profiles p ON s.customer_id = p.customer_id
        WHERE s.label_class IS NOT NULL AND p.{f} IS NOT NULL) GROUP BY x, y)""")
    return " UNION ALL ".join(parts)


SELECT_BY_CHI_SQUARE_SQL = _selection_sql(
    "max(n) * (sum(o * o / (r * c)) - 1) AS chi2, CAST((count(DISTINCT x) - 1) * (count(DISTINCT y) - 1) AS BIGINT) AS dof, "
    "CAST(max(n) AS BIGINT) AS n_rows")


def select_by_mutual_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information (nats) of each categorical customer attribute with the class label."""
    return selection.mutual_info(_labelled_profiles(spark, data_dir), CATEGORICAL, "label_class")


SELECT_BY_MUTUAL_INFO_SQL = _selection_sql(
    "greatest(sum(o / n * ln(o * n / (r * c))), 0.0) AS mutual_info, CAST(max(n) AS BIGINT) AS n_rows")
