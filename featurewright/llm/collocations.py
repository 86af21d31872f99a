"""Collocations: phrases whose words occur together more often than by chance.

Only frequent phrases matter, and all parts of a frequent phrase are at least
as frequent.  So counting takes two passes over the texts, which are dealt
into runs of a few megabytes:

1. Each run reports its word pairs with their counts.  The counts of a pair,
   sorted next to each other, give its total, and each run gets back those of
   its own pairs that are frequent.
2. Each run counts its words, and the phrases in which every pair is frequent.

What is left is a table of counts.  It is read as two sorted streams.  In
prefix order, a merge join meets every phrase with the counts of its left
parts; in suffix order, another one with those of its right parts.  A phrase
whose part lacks just one word also tells that part how often it is extended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurewright.llm.tables import RunFolder, pieces, read
from featurewright.llm.words import Words, gram_hashes, mix

#: Marks that end a piece of text; no phrase goes beyond one.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BLANKS = ENDS.copy()
BLANKS[[0x20, 0x09]] = True
#: Bytes of text in a run.
RUN = 1 << 22
#: Phrases that a run reports at once.
BATCH = 1 << 16


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs that the texts fall into."""
    run, size = TaskContext.get().partitionId() << 32, 0
    for part in (part for batch in batches for part in pieces([batch], "text", RUN // 4)):
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), run)), part.column("group"), part.column("text")], ["run", "group", "text"])
        size += part.column("text").nbytes
        if size >= RUN:
            run, size = run + 1, 0


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each run, which follow each other."""
    held, last = [], None
    for batch in batches:
        numbers = batch.column("run").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for start, end in zip(edges[:-1], edges[1:]):
            if start == end:
                continue
            if held and numbers[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            last = numbers[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


class Run:
    """The words of a run, with the piece and the group of each."""

    def __init__(self, rows: pa.Table):
        self.words = Words(rows["text"].combine_chunks(), lower=True, blanks=BLANKS)
        text = self.words.text_of()
        self.piece = np.concatenate(([0], np.cumsum(ENDS[self.words.data])))[self.words.start] + text
        groups = rows["group"].combine_chunks().dictionary_encode()
        self.names = groups.dictionary
        self.group = groups.indices.to_numpy()[text]
        self.salt = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in self.names.to_pylist()], np.uint64)[self.group]

    def phrases(self, size: int) -> np.ndarray:
        """Keys of the phrases of ``size`` words that start at each word; they differ between groups."""
        return mix(gram_hashes(self.words.hash, size) + self.salt)

    def whole(self, size: int) -> np.ndarray:
        """Whether that phrase ends within the piece."""
        inside = np.zeros(len(self.piece), bool)
        inside[:max(0, len(inside) - size + 1)] = self.piece[size - 1:] == self.piece[:max(0, len(inside) - size + 1)]
        return inside

    def texts(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words from each of these words on, joined by one space."""
        word = (at[:, None] + np.arange(size)).ravel()
        ends = np.cumsum(self.words.end[word] - self.words.start[word] + 1)  # a space follows each word
        begins = np.concatenate(([0], ends[:-1]))
        data = self.words.data[np.minimum(np.repeat(self.words.start[word] - begins, ends - begins) + np.arange(ends[-1]), len(self.words.data) - 1)]
        data[ends - 1] = 0x20
        inner = np.ones(len(data), bool)
        inner[ends[size - 1::size] - 1] = False
        offsets = np.concatenate(([0], ends[size - 1::size] - np.arange(1, len(at) + 1))).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data[inner]))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _gathered(batches):
        run = Run(rows)
        keys, counts = np.unique(run.phrases(2)[run.whole(2)], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), rows["run"][0].as_py())), pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int32))],
                                         ["run", "pair", "count"])


def _phrases(longest: int):
    """How often each word and each phrase of frequent pairs occurs in a run; size 0 stands for all words of a group."""

    def table(run: Run, group: np.ndarray, phrases: pa.Array, size: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([run.names.take(pa.array(group)), phrases, pa.array(np.full(len(group), size, np.int32)), pa.array(counts.astype(np.int64))],
                                          ["group", "phrase", "size", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _gathered(batches):
            run = Run(rows.filter(rows["text"].is_valid()))
            frequent = np.sort(rows["pair"].drop_null().to_numpy().view(np.uint64))
            keys = run.phrases(2)
            joined = run.whole(2)
            if len(frequent):
                joined &= frequent[np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)] == keys
            else:
                joined[:] = False
            total = np.bincount(run.group, minlength=len(run.names))
            yield table(run, np.arange(len(total)), pa.array([""] * len(total), pa.string()), 0, total)
            linked = np.ones(len(keys), bool)
            for size in range(1, longest + 1):
                if size > 1:  # the phrase one word shorter, and the pair at its end
                    linked[:len(keys) - size + 2] &= joined[size - 2:]
                    linked[max(0, len(keys) - size + 1):] = False
                at = np.flatnonzero(linked)
                _, first, counts = np.unique(run.phrases(size)[at], return_index=True, return_counts=True)
                first = at[first]
                for start in range(0, len(first), BATCH):
                    part = first[start:start + BATCH]
                    yield table(run, run.group[part], run.texts(part, size), size, counts[start:start + BATCH])

    return count


def phrase_counts(docs: DataFrame, group: Column, longest: int, least: int, run: RunFolder) -> DataFrame:
    """All words and phrases that occur ``least`` times in a group: ``group, phrase, size, f``; size 0 counts all words."""
    texts = docs.where("text IS NOT NULL").select(group.cast("string").alias("group"), "text")
    runs = run.keep(texts.mapInArrow(_deal, "run long, group string, text string"), "runs")
    pairs = runs.mapInArrow(_pairs, "run long, pair long, count int")
    frequent = pairs.withColumn("total", F.sum("count").over(Window.partitionBy("pair"))).where(F.col("total") >= least).select("run", "pair")
    # Texts and pairs of a run meet as sorted rows, so no row or list grows with the corpus.
    met = runs.unionByName(frequent, allowMissingColumns=True).repartition("run").sortWithinPartitions("run")
    counted = met.mapInArrow(_phrases(longest), "group string, phrase string, size int, count long")
    return run.keep(counted.groupBy("group", "phrase", "size").agg(F.sum("count").alias("f")).where((F.col("f") >= least) | (F.col("size") == 0)), "counts")


def cut_score(a: Column, left: Column, right: Column, n: Column) -> Column:
    """``1000 * a * n / (left * right)``, rounded down; exact beyond 64 bits."""
    a, left, right, n = (c.cast("decimal(19,0)") for c in (a, left, right, n))
    return F.call_function("div", F.lit(1000) * a * n, left * right)


def collocations(docs: DataFrame, group: Column, longest: int = 5, least: int = 100, top: int = 2000, absorbed: int = 100) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best, for each group.

    ``docs`` needs ``text`` and what the expression ``group`` reads.  Texts are
    lower-cased (A to Z) and end phrases at ``. , ; : ! ?`` and line breaks;
    words are parted by blanks and tabs.  A phrase occurs ``a`` times, at least
    ``least``; its parts left and right of a cut ``l`` and ``r`` times, and the
    group has ``n`` words.  The cut with the least ``1000 * a * n / (l * r)``
    gives the score.  A phrase is left out if a longer one around it occurs at
    least ``absorbed`` percent as often.  Returns the first ``top`` phrases of
    each group by score, frequency and text: ``group, rank, phrase, a, l, r, n,
    score``.  Null texts have no words; repeated rows count as often as they
    occur; a null group is a group of its own.
    """
    run = RunFolder(docs.sparkSession, "collocations")
    # The mark tells a null group from one that is empty.
    counts = phrase_counts(docs, F.coalesce(F.concat(F.lit("+"), group.cast("string")), F.lit("")), longest, least, run)
    cuts = (counts.where("size > 1").select("group", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumns({side: F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)
                          for side, words in (("left", F.col("k")), ("right", F.col("k") - F.col("size")))}))
    parts = counts.where("size > 0")
    by_prefix, by_suffix = (parts.select("group", F.col("phrase").alias(side), F.col("f").alias(side[0])).hint("merge") for side in ("left", "right"))
    # Unlike the counts, a common part occurs in many cuts; the join splits such parts.
    cuts = run.keep(cuts.join(by_prefix, ["group", "left"]).join(by_suffix, ["group", "right"]), "cuts")
    longer = (cuts.where("k = size - 1").select("group", F.col("left").alias("phrase"), "a")
              .union(cuts.where("k = 1").select("group", F.col("right").alias("phrase"), "a")).groupBy("group", "phrase").agg(F.max("a").alias("extended")))
    totals = counts.where("size = 0").select("group", F.col("f").alias("n"))
    scored = cuts.join(totals, "group").withColumn("score", cut_score(F.col("a"), F.col("l"), F.col("r"), F.col("n")))
    best = scored.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = best.join(longer, ["group", "phrase"], "left").where(F.col("extended").isNull() | (100 * F.col("extended") < absorbed * F.col("a")))
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.select("group", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.when(F.col("group") != "", F.substring("group", 2, 1 << 30)).alias("group"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    found = collocations(read(spark, data_dir, "documents"), F.coalesce("lang", F.lit("und")))
    return found.withColumnRenamed("group", "lang")
