import random
import time

import numpy as np
import pytest
import sentencepiece

from featurewright.llm import piece_coding
from tests.llm.helpers import documents, odd_texts


@pytest.fixture(scope="module")
def model():
    return piece_coding.read_model()


def check(spark, model, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    coded = piece_coding.encode_texts(documents(spark, list(enumerate(texts))), model).collect()
    assert len(coded) == len(texts)
    for row in coded:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def test_codes_equal_the_library_on_odd_texts(spark, model):
    rnd = random.Random(1)
    alphabet = "aabcdeeinorst  .,\n\t▁éßжé漢字かな\U0001f600 ​\x00<s></s>ſﬁ①"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(40))) for _ in range(1500)]
    check(spark, model, odd_texts() + texts + ["a" * 3000, " " * 50, "▁▁ a ▁", "<s>", "</s> x", "<unk>", "<0x0A>"])


def test_codes_equal_the_library_on_documents(spark, model, data_root):
    texts = [row.text for row in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    check(spark, model, texts)


def test_long_runs_take_linear_time(model):
    coder, library = piece_coding.PieceCoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    start = time.process_time()
    for text in ("word" + " " * 200_000, " " * 150_001 + "x", "ab" * 100_000, "." * 200_000, "\n" * 200_000):
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert time.process_time() - start < 60


def test_no_rows(spark, model):
    assert piece_coding.encode_texts(documents(spark, []), model).collect() == []
