import random
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from featurewright.llm import packing
from tests.llm.helpers import documents, odd_texts, sentence


def check(found, rows, tokenizer, window):
    """Every id lies in one piece, and pieces fill sequences without gaps."""
    texts = dict(rows)
    encoder, pieces, sequences = Tokenizer.from_buffer(tokenizer), {}, {}
    for row in found:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        ids, at = [*encoder.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], 0
        for row in sorted(own, key=lambda row: row.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(array("I", ids[row.start:at]).tobytes())
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for row in sorted(own, key=lambda row: row.offset):
            assert row.offset == at
            at += row.length
        assert at <= window
    return sum(row.length for row in found) / (window * len(sequences))


@pytest.mark.parametrize("window, unit", [(4096, 8), (64, 1)])
def test_pieces_hold_all_ids(spark, window, unit):
    rnd = random.Random(10)
    texts = odd_texts() + ["<|endoftext|> x", "don't 'tis a's", "x" * 500] + [sentence(rnd, int(rnd.paretovariate(0.8) * 20) % 3000) for _ in range(300)]
    rows, tokenizer = list(enumerate(texts)), packing.read_tokenizer()
    filled = check(packing.pack(documents(spark, rows), tokenizer, window=window, unit=unit, block=50).collect(), rows, tokenizer, window)
    assert filled > 0.97


def test_words_are_encoded_as_whole_texts(data_root, spark):
    tokenizer = packing.read_tokenizer()
    words, encoder, rnd = packing.WordIds(tokenizer), Tokenizer.from_buffer(tokenizer), random.Random(12)
    alphabet = "abcde'st0123.,;:!?*$%&#| \n\tÉßİ漢\U0001f600́​\x1c<|>_-"
    texts = ["".join(rnd.choices(alphabet, k=rnd.randrange(30))) for _ in range(4000)]
    texts += [row.text for row in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    for text in texts:
        assert words.encode(text) == array("I", encoder.encode(text or "", add_special_tokens=False).ids).tobytes(), repr(text)


def test_repeats_are_the_non_negative_least_squares():
    combinations, counts = np.array([[4, 0, 0], [3, 1, 0], [2, 2, 0], [2, 1, 1]]), np.array([0, 8, 9, 5, 3])
    x = packing.repeats(combinations, counts)
    matrix = np.array([[(row == n).sum() for row in combinations] for n in range(1, 5)])
    slope = matrix.T @ (matrix @ x - counts[1:])
    assert (x >= 0).all() and (slope > -1e-3).all() and abs(slope @ x) < 1e-2


def test_no_rows(spark):
    assert packing.pack(documents(spark, []), packing.read_tokenizer()).collect() == []
