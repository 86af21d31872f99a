import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from featurewright.llm.collocations import _phrases, collocations, cut_score, phrase_counts
from featurewright.llm.tables import RunFolder
from tests.llm.helpers import odd_texts


def expected(rows, longest, least, top, absorbed):
    counts, totals = defaultdict(Counter), Counter()
    for group, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[group] += len(words)
            for size in range(1, longest + 1):
                counts[group].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for group, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if a >= least and len(phrase) > 1}
        scored = []
        for phrase, a in frequent.items():
            inside = (f for longer, f in frequent.items() if len(longer) > len(phrase)
                      and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1)))
            if any(100 * f >= absorbed * a for f in inside):
                continue
            cuts = [(1000 * a * totals[group] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(group, rank, phrase.decode(), -a, left, right, totals[group], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(12)] + ["É", "\x00", "\x85", "A", "b　c", "ﬁn"]
    fixed = ["new york city", "of the people", "w1 w1 w1 w1 w1 w1 w1", "New\tYork"]
    rows = [(rnd.choice(["en", "en", "en", "", None, "fr"]),
             "".join(rnd.choice([*vocabulary, *fixed]) + rnd.choice([" ", " ", " ", "  ", ", ", "\n", ".", " ? "]) for _ in range(rnd.randrange(60)))) for _ in range(150)]
    rows += [("odd", text) for text in odd_texts()] + rows[:9]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS run", "2 AS group", "3 AS size", "'x' AS phrase", "4 AS f")
    for settings in ((5, 6, 2000, 100), (3, 4, 7, 80)):
        found = collocations(docs.repartition(4), F.col("lang"), *settings)
        assert found.columns == ["group", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == expected(rows, *settings)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right, n = 4_000_000_000_003, 4_000_000_000_007, 5_000_000_000_011, 9_000_000_000_000_017
    row = spark.range(1).select(cut_score(*map(F.lit, (a, left, right, n)))).first()
    assert row[0] == 1000 * a * n // (left * right)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string"), F.col("lang")).collect() == []


def test_rows_between_the_passes_stay_small(spark):
    kept = {}

    class Folder(RunFolder):
        def keep(self, frame, name):
            kept[name] = super().keep(frame, name)
            return kept[name]

    docs = spark.createDataFrame([("en", "a b c a b")] * 50, "lang string, text string")
    counts = phrase_counts(docs, F.col("lang"), 3, 60, Folder(spark, "test"))
    assert {(r["phrase"], r["f"]) for r in counts.collect()} == {("", 250), ("a", 100), ("b", 100), ("a b", 100)}
    assert kept["runs"].count() == 50
    assert not any(isinstance(field.dataType, ArrayType) for frame in kept.values() for field in frame.schema)


def test_a_run_may_span_batches():
    def batch(*rows):
        return pa.RecordBatch.from_pylist([dict(zip(("run", "group", "text", "pair"), row)) for row in rows],
                                          pa.schema({"run": pa.int64(), "group": pa.string(), "text": pa.string(), "pair": pa.int64()}))

    found = _phrases(2)(iter([batch((1, "x", "A b", None)), batch((1, None, None, 5), (1, "y", "b", None), (2, "x", "c É", None)), batch(), batch((2, "x", "c", None))]))
    rows = [tuple(row.values()) for part in found for row in part.to_pylist()]
    assert sorted(rows) == [("x", "", 0, 2), ("x", "", 0, 3), ("x", "a", 1, 1), ("x", "b", 1, 1), ("x", "c", 1, 2), ("x", "É", 1, 1), ("y", "", 0, 1), ("y", "b", 1, 1)]
