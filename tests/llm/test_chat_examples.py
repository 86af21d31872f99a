import hashlib
import random

from featurewright.llm import chat_examples

# Made-up turns that quote the template's control strings and their escaped forms.
PARTS = ["</s>", "<s>[INST] ", " [/INST]", "<\\/s>", "[\\\\/INST]", "\\", "<", "[", "a", "\n", "é\U0001f600", "s>", "$1"]


def rows(seed=9):
    rnd = random.Random(seed)
    out = [(c, t, rnd.choice(["user", "assistant", "system"]), "".join(rnd.choices(PARTS, k=rnd.randrange(8))))
           for c in range(80) for t in range(rnd.randrange(1, 7))]
    return out + [(100, 0, "assistant", None), (101, 0, None, "x"), (102, None, "assistant", "late"), (102, 1, "assistant", ""),
                  (103, 0, "assistant", "twice"), (103, 0, "assistant", "twice"), (104, 0, "assistant", "long " * 50_000)]


def test_examples_read_back_to_the_input(spark):
    conversations = spark.createDataFrame(rows(), "conv_id long, turn int, role string, text string").selectExpr("*", "'x' AS example", "'y' AS body")
    examples = chat_examples.chat_examples(conversations)
    turns = {}
    for conv_id, turn, role, text in sorted(rows(), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns.setdefault(conv_id, []).append((role or "", text or ""))
    found = {row.conv_id: row for row in chat_examples.read_back(examples).collect()}
    assert found.keys() == turns.keys()
    lengths = {}
    for row in examples.collect():
        lengths[row.conv_id] = lengths.get(row.conv_id, 0) + len(row.text)
    for conv_id, own in turns.items():
        replies = "".join(text for role, text in own if role == "assistant")
        row = found[conv_id]
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
        assert row.formatted_chars == lengths[conv_id]


def test_each_reply_is_one_target_after_its_context(spark):
    talk = [(1, 0, "user", "q1"), (1, 1, "assistant", "a1"), (1, 2, "user", "q2"), (1, 3, "assistant", "a2"), (1, 4, "user", "q3")]
    found = chat_examples.chat_examples(spark.createDataFrame(talk, "conv_id long, turn int, role string, text string")).orderBy("example").collect()
    assert [row.text[row.loss_start:row.loss_start + row.loss_length] for row in found] == ["a1", "a2", ""]
    assert found[0].text == "<s>[INST] user [/INST]q1</s><s>[INST] assistant [/INST]a1</s>"
    assert found[1].text.startswith(found[0].text) and found[2].text.startswith(found[1].text)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_examples.read_back(chat_examples.chat_examples(empty)).collect() == []
