import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from featurewright.llm import language_id
from tests.llm.helpers import documents, odd_texts

# Made-up training texts in two Latin languages and a Greek one.
LABELLED = [("the house and the garden were quiet that night when they went there", "en"),
            ("das haus und der garten waren still in der nacht als sie dorthin gingen", "de"),
            ("το σπίτι και ο κήπος ήταν ήσυχα εκείνη τη νύχτα", "el"), (None, "en"), ("no label", None)]


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_id.identify_documents(spark, f"{data_root}/sf0.01").where("held_out").join(
        docs.where("lang IS NOT NULL AND length(text) > 40"), "doc_id")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 50 and right / total > 0.95


def test_spans_of_mixed_text(spark):
    model = language_id.train(spark.createDataFrame(LABELLED * 3, "text string, lang string"))
    text = f"{LABELLED[0][0]}. {LABELLED[1][0]}! και"
    row = language_id.identify(documents(spark, [(1, text)]), model).first()
    assert [span.lang for span in row.spans] == ["en", "de", "el"]
    assert text[row.spans[1].start:row.spans[1].end] == LABELLED[1][0]
    assert 0 < row.score <= 1


def test_odd_texts_and_tables(spark):
    texts = odd_texts()
    labelled = spark.createDataFrame(LABELLED, "text string, lang string")
    for model in (language_id.train(labelled), language_id.train(labelled.limit(0))):
        found = language_id.identify(documents(spark, list(enumerate(texts))), model).collect()
        for row in found:
            has_letter = any(c.isalpha() for c in texts[row.doc_id] or "")
            assert (row.lang_pred == "und") == (not has_letter or not model.languages)
            assert 0 <= row.score <= 1
        assert len(found) == len(texts)
        assert language_id.identify(documents(spark, []), model).collect() == []


def test_best_path_equals_brute_force():
    rnd = np.random.default_rng(2)
    for _ in range(40):
        scores = rnd.normal(size=(6, 3)) * 3

        def value(path):
            return sum(scores[i, x] for i, x in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))

        best = max(itertools.product(range(3), repeat=6), key=value)
        assert np.isclose(value(language_id.best_path(scores, 2.0)), value(best))


def test_labels_equal_the_best_path_in_short_mixed_texts():
    # Made-up words of one letter each, whose scores are drawn at random.
    rnd = np.random.default_rng(5)
    text = "a b c d e f"
    buckets = language_id.Letters([text]).bucket[::2]
    several = 0
    for _ in range(3000):
        letters = np.zeros((language_id.BUCKETS, 3), np.float32)
        letters[buckets] = rnd.normal(size=(6, 3))
        model = language_id.LanguageModel(["x", "y", "z"], letters, np.ones((len(language_id.SCRIPT_NAMES) + 1, 3), bool), 2.0)
        path = language_id.best_path(letters[buckets].astype(float), 2.0)
        spans = language_id.label_texts([text, text], model)[1][2]
        assert [model.languages[x] for x, _ in itertools.groupby(path)] == [span["lang"] for span in spans]
        several += len(spans) > 1
    assert several > 100
