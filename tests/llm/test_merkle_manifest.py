import hashlib
import random

import pytest
from pyspark.sql import functions as F

from featurewright.llm import merkle_manifest


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(row):
    values = [None if value is None else str(value) for value in row]
    return digest("-" if value is None else f"{len(value.encode())}:{value}" for value in values)


def fold(nodes):
    """The root over all nodes, and each node's siblings level by level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            siblings[i].append((nodes[first:place], nodes[place + 1:first + 3]))
            at[i] = place // 3
        nodes = [digest(nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def expected(rows, received):
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted(((row[0] is not None, row[0] or 0, row_digest(row), row) for row in rows if row[1] == source), key=lambda x: x[:3])
        trees[source] = own, *fold([x[2] for x in own])
    root, above = fold([trees[source][1] for source in sources])
    out = []
    for source, upper in zip(sources, above):
        own, subroot, siblings = trees[source]
        for (_, _, leaf, row), path in zip(own, siblings):
            node = row_digest((*row[:4], received(row[4])))
            for left, right in path + upper:
                node = digest([*left, node, *right])
            proof = digest(x for left, right in path + upper for x in (*left, *right))
            out.append((row[0], leaf, subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def documents(spark, rows):
    """With further columns whose names the operator also uses inside."""
    frame = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    return frame.selectExpr("*", "'x' AS folder", "1 AS at", "2 AS size", "'y' AS digest", "'z' AS received", "3 AS position")


@pytest.mark.parametrize("levels", [2, 6])
def test_every_row_equals_a_plain_tree(spark, levels):
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["big"] * 6 + ["é", "", None, "z", "Z"]), rnd.choice([None, "en"]), rnd.choice([None, 7]),
             rnd.choice([None, "", "a\nb", "plain", "é\n", f"text {i}"])) for i in range(120)]
    rows += [(500, "alone", None, None, "long " * 200_000), (None, "big", None, None, None), (3, "big", "en", 1, "same"), (3, "big", "en", 1, "same")]
    # The received copies are made up for the test: they lack their line breaks.
    found = merkle_manifest.manifest(documents(spark, rows).repartition(5), F.replace("text", F.lit("\n"), F.lit("")), levels)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, lambda text: text and text.replace("\n", ""))


@pytest.mark.parametrize("size", [1, 10])
def test_one_source_is_its_own_root(spark, size):
    rows = [(i, None, None, None, "x") for i in range(size)]
    found = merkle_manifest.manifest(documents(spark, rows))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, lambda text: text)


def test_no_rows(spark):
    assert merkle_manifest.manifest(documents(spark, [])).collect() == []
