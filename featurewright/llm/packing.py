"""Packing documents into fixed token windows by histogram.

Only the histogram of piece lengths decides the plan.  Combinations of up to
three lengths that fill a window exactly are enumerated, non-negative least
squares finds how often to use each, counts are rounded down, and what is left
is packed greedily, longest first.  Pieces then take the planned places by
their rank among pieces of equal length, so no task ever sees all documents.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featurewright.llm.tables import RunFolder, pieces, read

MAX_CACHED = 400_000
#: Python splits at these separators, the tokenizer doesn't.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_TAIL = ".,;:!?*$%&#|"


class WordIds(dict):
    """Token ids of words; the tokenizer drops white space and merges nothing across it.

    A tail of punctuation after a letter or digit is a word of its own to the
    tokenizer and is looked up apart.
    """

    def __init__(self, tokenizer: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(tokenizer)

    def direct(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(_TAIL)
        if core and len(core) < len(word) and "<|" not in word and core[-1].lower().isalnum():
            ids = self[core] + self[word[len(core):]]
        else:
            ids = self.direct(word)
        if len(self) < MAX_CACHED:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if _NOT_SPACE.search(text):
            return self.direct(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_ids(tokenizer: bytes) -> WordIds:
    return WordIds(tokenizer)


def cut(docs: DataFrame, tokenizer: bytes, end_id: int, window: int) -> DataFrame:
    """Cut each document's ids, with ``end_id`` after the last, into whole windows and a rest."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer), array("I", [end_id]).tobytes()
        for batch in pieces(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = words.encode(text) + end
                for start in range(0, len(ids), 4 * window):
                    part = ids[start:start + 4 * window]
                    rows.append((doc_id, start // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        tokens, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def repeats(combinations: np.ndarray, counts: np.ndarray, steps: int = 1500) -> np.ndarray:
    """Non-negative x that brings ``sum(x * combinations)`` closest to ``counts`` in least squares.

    ``combinations`` holds the lengths in each, 0 standing for none.  The
    method is the projected gradient with momentum.
    """
    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(column, x, len(counts)) for column in combinations.T)
        total[0] = 0
        return total

    probe = np.ones(len(combinations))
    for _ in range(30):  # the step size follows from the greatest eigenvalue
        grown = used(probe)[combinations].sum(1)
        bound = np.linalg.norm(grown) / np.linalg.norm(probe)
        probe = grown / np.linalg.norm(grown)
    x = y = np.zeros(len(combinations))
    speed = 1.0
    target = counts.astype(float)
    target[0] = 0
    for _ in range(steps):
        new = np.maximum(0, y - (used(y) - target)[combinations].sum(1) / (1.05 * bound))
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        y = new + (speed - 1) / faster * (new - x)
        x, speed = new, faster
    return x


@dataclass
class Plan:
    """Places for pieces, sorted by length: ranks from ``rank`` on go ``each`` to a sequence, from ``sequence`` on."""

    length: np.ndarray
    rank: np.ndarray
    each: np.ndarray
    sequence: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        order = np.searchsorted(self.length * (1 << 40) + self.rank, length * (1 << 40) + rank, "right") - 1
        return self.sequence[order] + (rank - self.rank[order]) // self.each[order]


def plan(counts: np.ndarray) -> Plan:
    """Plan windows of ``len(counts) - 1`` units for ``counts[n]`` pieces of n units."""
    window = len(counts) - 1
    left = counts.copy()
    patterns: list[tuple[dict[int, int], int]] = []

    def use(lengths: dict[int, int], most: int) -> None:
        times = min(most, *(int(left[n]) // k for n, k in lengths.items()))
        if times > 0:
            patterns.append((lengths, times))
            for n, k in lengths.items():
                left[n] -= times * k

    use({window: 1}, int(left[window]))
    present = np.flatnonzero(left)
    if len(present):
        a, b = (x.ravel() for x in np.meshgrid(present, np.concatenate(([0], present)), indexing="ij"))
        rest = window - a - b
        fits = (rest >= 0) & (a >= b) & (b >= rest)
        a, b, rest = a[fits], b[fits], rest[fits]
        fits = (rest == 0) | (left[rest] > 0)
        combinations = np.column_stack((a, b, rest))[fits]
        if len(combinations):
            x = repeats(combinations, left)
            for i in np.argsort(-x, kind="stable"):
                lengths, times = np.unique(combinations[i][combinations[i] > 0], return_counts=True)
                use(dict(zip(lengths.tolist(), times.tolist())), int(x[i]))
    while left.any():
        room, lengths = window, {}
        for n in np.flatnonzero(left)[::-1].tolist():
            if times := min(int(left[n]), room // n):
                lengths[n] = times
                room -= times * n
        use(lengths, int(left.max()))
    rows, sequence, ranks = [], 0, np.zeros(window + 1, np.int64)
    for lengths, times in patterns:
        for n, k in lengths.items():
            rows.append((n, ranks[n], k, sequence))
            ranks[n] += times * k
        sequence += times
    return Plan(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack(docs: DataFrame, tokenizer: bytes, end_id: int = 2, window: int = 4096, unit: int = 8, block: int = 2048) -> DataFrame:
    """Pack all token ids of all documents into sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty and leaves ``end_id`` alone.  Lengths are planned in
    steps of ``unit`` tokens, which bounds the padding for each piece.  Returns
    one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``; an empty table gives none.
    """
    run = RunFolder(docs.sparkSession, "packing")
    cuts = run.keep(cut(docs, tokenizer, end_id, window).withColumn("units", F.ceil(F.col("length") / unit)), "pieces")
    counts = np.zeros(window // unit + 1, np.int64)
    for row in cuts.groupBy("units").count().collect():  # at most window / unit rows
        counts[row.units] = row["count"]
    places = plan(counts)
    # Pieces of one length are ranked block by block, so that a frequent length needs no task of its own.
    blocks = max(1, int(counts.sum()) // block)
    cuts = cuts.withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))
    before = (cuts.groupBy("units", "block").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("units").orderBy("block")) - F.col("count")).drop("count"))
    inside = F.row_number().over(Window.partitionBy("units", "block").orderBy("doc_id", "start", "ids_crc32"))
    ranked = cuts.withColumn("inside", inside - 1).join(before, ["units", "block"]).withColumn("rank", F.col("before") + F.col("inside"))

    @F.pandas_udf("long")
    def sequence(units, rank):
        return units._constructor(places.place(units.to_numpy(), rank.to_numpy()))

    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.withColumn("sequence_id", sequence("units", "rank"))
            .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def read_tokenizer(path: str | None = None) -> bytes:
    """The tokenizer file's bytes; by default that of ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 4096 tokens."""
    return pack(read(spark, data_dir, "documents"), read_tokenizer(tokenizer_path))
