import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurewright.llm import jaccard_join
from tests.llm.helpers import documents, odd_texts, sentence


def grams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def expected(rows, size=5, percent=80):
    sets = {doc_id: grams(text, size) for doc_id, text in rows}
    least = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while least[x] != x:
            x = least[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                least[y] = x
    same = {}
    for doc_id in ids:
        same.setdefault(sets[doc_id] or doc_id, doc_id)
    return sorted((doc_id, len(sets[doc_id]), root(doc_id), same[sets[doc_id] or doc_id]) for doc_id, _ in rows)


def edited(rnd, text, changes):
    words = text.split()
    for _ in range(changes):
        at = rnd.randrange(len(words))
        words[at:at + 1] = rnd.choice([[], ["New"], [words[at], "more"]])
    return " ".join(words)


@pytest.mark.parametrize("block_sets", [256, 3])
def test_components_equal_brute_force(spark, monkeypatch, block_sets):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block_sets)
    rnd = random.Random(11)
    texts = odd_texts()
    for length in (3, 6, 12, 40, 90, 200):
        for _ in range(4):
            base = sentence(rnd, length)
            texts += [base, base.upper(), *(edited(rnd, base, rnd.randrange(1, 2 + length // 25)) for _ in range(6))]
    chain = sentence(rnd, 100)
    for _ in range(30):  # each is near the one before, few are near the first
        chain = edited(rnd, chain, 1)
        texts.append(chain)
    passage = sentence(rnd, 60)
    texts += [f"{passage} {sentence(rnd, 20)}" for _ in range(40)]
    rnd.shuffle(texts)
    rows = list(enumerate(texts))
    rows += rows[:3]  # repeated rows
    found = jaccard_join.similar_components(documents(spark, rows).repartition(7))
    assert sorted((row.doc_id, row.n_shingles, row.component_id, row.set_id) for row in found.collect()) == expected(rows)


def test_similarity_of_exactly_the_limit_links(spark):
    words = [f"w{i}" for i in range(13)]
    rows = [(1, " ".join(words[:12])), (2, " ".join(words[:11] + ["x"])), (3, " ".join(words[:10])), (4, None)]
    # 8 shingles and 6: 6 of 8 is too few; 10 of 8 and 9: 8 of 9 is enough.
    rows.append((5, " ".join(words)))
    found = jaccard_join.similar_components(documents(spark, rows))
    assert sorted((row.doc_id, row.n_shingles, row.component_id, row.set_id) for row in found.collect()) == expected(rows)


def test_blocks_report_one_host_for_each_similar_guest():
    kind = pa.struct([("id", pa.int64()), ("grams", pa.list_(pa.int64()))])
    hosts, guests = (pa.array([{"id": i, "grams": list(grams)} for i, grams in block.items()], kind) for block in (
        {1: range(10), 2: range(9), 3: range(50, 60)}, {4: range(1, 10), 5: range(5, 15), 6: range(50, 61), 7: range(100, 110)}))
    assert jaccard_join.similar_guests(hosts, guests, 80) == [(4, 1), (6, 3)]


def test_prefixes_are_built_once(spark, monkeypatch, capsys):
    keep, plans = jaccard_join.RunFolder.keep, {}

    def explained(self, frame, name):
        capsys.readouterr()
        frame.explain()
        plans[name] = capsys.readouterr().out.split("== Initial Plan ==")[0]
        return keep(self, frame, name)

    monkeypatch.setattr(jaccard_join.RunFolder, "keep", explained)
    rnd = random.Random(12)
    jaccard_join.similar_components(documents(spark, [(i, sentence(rnd, 30)) for i in range(5)]))
    assert "Exchange hashpartitioning(gram" not in plans["prefixes"]  # they are read as written, not sorted again for each use


def test_grams_rank_by_magnitude_of_frequency_then_hash(spark):
    rows = [(1, 5), (1, 1 << 62), (2, -(1 << 62)), (3, 1 << 40), (4, 7), (1 << 40, 0)]
    ranks = [row[0] for row in spark.createDataFrame(rows, "df long, gram long").coalesce(1).select(jaccard_join.ranked(F.col("df"), F.col("gram"))).collect()]
    assert [ranks.index(rank) for rank in sorted(ranks)] == [0, 1, 3, 2, 4, 5] and ranks[0] >= 0


def test_no_rows(spark):
    assert jaccard_join.similar_components(documents(spark, [])).collect() == []
