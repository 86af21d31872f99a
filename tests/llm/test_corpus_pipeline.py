import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import sentence


def table(spark, rows):
    frame = spark.createDataFrame([(i, text, "en" if text else None) for i, text in rows], "doc_id long, text string, lang string")
    return frame.selectExpr("doc_id", "text", "lang", "'web' AS source", "cast(length(text) AS long) AS n_chars", "'x' AS kept", "1 AS component_id")


def test_stages_keep_clean_documents_and_drop_copies(spark, scratch):
    rnd = random.Random(13)
    clean = [sentence(rnd, 120, 5000) for _ in range(20)]
    passage = sentence(rnd, 60, 5000)
    rows = list(enumerate([*clean, clean[0], clean[1] + " end", None, "", "12 34", f"{clean[2]} {passage} a", f"{sentence(rnd, 90)} {passage} b", passage]))
    docs, ids = table(spark, rows), []
    columns = docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{scratch}/pipeline/{i}")
        docs = spark.read.parquet(f"{scratch}/pipeline/{i}")
        ids.append({row.doc_id for row in docs.select("doc_id").distinct().collect()})
        assert i == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    assert ids[0] == set(range(28)) - {22, 23, 24}
    assert ids[1] == ids[0] - {0}
    assert ids[2] == ids[1] - {21}
    assert ids[3] == ids[2] - {2, 27} == ids[4]  # the whole texts of these recur in longer ones
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{scratch}/pipeline/3").collect()}
    assert texts[5] == clean[5] and passage not in texts[26] and texts[26].endswith(" b")


def test_texts_without_labels_stay(spark):
    docs = table(spark, enumerate(["some words", None, "", "12 34", "ночь", "1 é"])).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.with_language(spark, docs, "")
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == {0, 4, 5}


def test_stages_on_no_rows(spark):
    empty = table(spark, [(1, "a")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").collect() == []
