import random
import re

import numpy as np
import pytest

from featurewright.llm import phrase_index
from tests.llm.helpers import documents, odd_texts, sentence


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def items_table(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr("*", "'x' AS sizes", "'y' AS phrases", "1 AS items")


def expected(docs, items, window=10):
    phrases = {}
    for item, text in items:
        found = words(text)
        for at in range(max(1, len(found) - window + 1) if found else 0):
            phrases.setdefault(tuple(found[at:at + window]), set()).add(item)
    sizes = {len(phrase) for phrase in phrases}
    out = []
    for doc_id, text in docs:
        own, hit, items_found = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if ids := phrases.get(tuple(own[at:at + size])):
                    hit.update(range(at, at + size))
                    items_found |= ids
        out.append((doc_id, len(own), sorted(hit), sorted(str(item) for item in items_found if item is not None)))
    return sorted(out, key=str)


def places(row):
    return row.doc_id, row.n_words, [at for span in row.spans for at in range(span.start, span.end)], row.items


def corpus(rnd):
    items = [(i, sentence(rnd, rnd.choice([2, 9, 10, 11, 40]), 60).capitalize()) for i in range(30)]
    items += [(30, None), (31, ""), (32, "..!"), (None, sentence(rnd, 12)), (3, sentence(rnd, 15)), (7, items[7][1])]
    texts = odd_texts()
    for _ in range(60):
        parts = [sentence(rnd, rnd.randrange(30), 60)]
        for _ in range(rnd.randrange(3)):
            passage = rnd.choice(items)[1] or ""
            parts += [", ".join(passage.split()[rnd.randrange(3):]), sentence(rnd, rnd.randrange(5), 60)]
        texts.append(" ".join(parts))
    rows = list(enumerate(texts))
    return rows + rows[:12] + [(None, texts[-1])], items


@pytest.mark.parametrize("seed", [1, 2])
def test_hits_equal_brute_force(spark, seed):
    docs, items = corpus(random.Random(seed))
    # Over several partitions each side has several blocks.
    found = phrase_index.find_phrases(documents(spark, docs).repartition(3), items_table(spark, items).repartition(seed))
    assert sorted(map(places, found.collect()), key=str) == expected(docs, items)


def test_slack_finds_displaced_words(spark):
    docs = [(1, "x a b c d e y"), (2, "x a b new c d e y"), (3, "a b one two c d e"), (4, "c d e a b")]
    found = phrase_index.find_phrases(documents(spark, docs), items_table(spark, [(1, "a b c d e")]), window=5, slack=1)
    assert {row.doc_id for row in found.collect() if row.items} == {1, 2}


def test_starts_are_tried_in_blocks(monkeypatch):
    monkeypatch.setattr(phrase_index, "TRIED", 4)
    terms = np.array([5, 9], np.uint64)  # the text: 5 9 5 9 5 9
    segment = phrase_index.Segment([1], np.array([6]), terms.tobytes(), np.array([3, 3]).tobytes(), np.diff([3, 5, 7, 4, 6, 8], prepend=0).astype(np.int32).tobytes(), 3)
    phrase, start = segment.find(np.array([[5, 9], [9, 5], [9, 0]], np.uint64), np.array([2, 2, 1]))
    assert sorted(zip(phrase.tolist(), start.tolist())) == [(0, 3), (0, 5), (0, 7), (1, 4), (1, 6), (2, 4), (2, 6), (2, 8)]


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, None)], [(1, "a")])])
def test_empty_sides(spark, docs, items):
    found = phrase_index.find_phrases(documents(spark, docs), items_table(spark, items)).collect()
    assert [(row.doc_id, row.spans, row.items) for row in found] == [(doc_id, [], []) for doc_id, _ in docs]
