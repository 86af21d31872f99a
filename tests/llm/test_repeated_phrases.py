import hashlib
import random
import re
from collections import Counter

from featurewright.llm import repeated_phrases
from tests.llm.helpers import documents, odd_texts, sentence


def expected(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    starts = Counter(tuple(x[i:i + window]) for x in words for i in range(len(x) - window + 1))
    out = []
    for (doc_id, _), own in zip(rows, words):
        gone = set()
        for i in range(len(own) - window + 1):
            if starts[tuple(own[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        out.append((doc_id, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def result(frame):
    return sorted(tuple(row) for row in frame.drop("kept", "text_hash").collect())


def test_removal_equals_brute_force(spark):
    rnd = random.Random(5)
    passages = [sentence(rnd, n) for n in (34, 35, 36, 50, 120)]
    texts = odd_texts() + [sentence(rnd, 80) for _ in range(30)]
    for _ in range(60):
        a, b = rnd.choice(passages), rnd.choice(passages)
        cut = b.split()[rnd.randrange(30):]
        texts.append(" ".join([sentence(rnd, rnd.randrange(1, 40)), a, sentence(rnd, rnd.randrange(1, 3)), *cut]))
    texts += ["ha " * 34, "ha " * 35, "ha " * 36, "ho hi " * 40, "same " * 500 + "end"]
    rows = list(enumerate(texts))
    assert result(repeated_phrases.remove_repeats(documents(spark, rows).repartition(6))) == expected(rows, 35)


def test_short_windows_over_few_words(spark):
    rnd = random.Random(6)
    rows = [(i, sentence(rnd, rnd.randrange(60), 3)) for i in range(40)]
    assert result(repeated_phrases.remove_repeats(documents(spark, rows), window=12)) == expected(rows, 12)


def test_repeated_rows_repeat_each_other(spark):
    rnd = random.Random(7)
    rows = [(1, sentence(rnd, 50)), (2, sentence(rnd, 60)), (3, sentence(rnd, 20))]
    rows += rows[:1] + [(2, "other text")] + rows[2:3] * 2
    assert result(repeated_phrases.remove_repeats(documents(spark, rows))) == expected(rows, 35)


def test_reading_the_result_moves_no_texts_again(spark, capsys):
    passage = sentence(random.Random(8), 50)
    found = repeated_phrases.remove_repeats(documents(spark, [(1, f"{passage} a"), (2, f"b {passage}")]))
    found.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert {row.kept for row in found.collect()} == {"a", "b"}


def test_no_rows(spark):
    assert repeated_phrases.remove_repeats(documents(spark, [])).collect() == []
