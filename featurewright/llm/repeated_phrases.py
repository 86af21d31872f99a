"""Removal of passages that recur anywhere in a corpus.

A window is a run of consecutive words of one document; each word of a window
that also starts elsewhere goes.  Counting every window of a corpus would move
many times its text, so windows are first gathered into stretches:

1. The word n-gram of least hash in a window is its anchor.  Equal windows have
   equal anchors, and neighbouring windows share theirs, so a stretch of
   windows needs one row.  Anchors that occur once rule their stretches out.
2. Where all stretches of an anchor are equal, all their windows recur.  Where
   they differ, as at the ends of a shared passage, their windows are counted.
3. The counts tell where each recurring window starts.  In every batch of
   documents that hold some, an Aho-Corasick automaton of the batch's own
   phrases marks the words to remove.  An automaton never outgrows its batch,
   however many phrases the corpus repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.llm.tables import RunFolder, pieces, read
from featurewright.llm.words import Words, range_hashes

GRAM = 8


class Stretches:
    """Maximal runs of windows with one anchor, over several texts.

    ``start`` and ``end`` are the first and last window (by its first word) of
    each stretch; stretches of text i are ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, words: Words, window: int):
        grams = words.grams(GRAM)
        span = window - GRAM + 1
        best, at, width = grams, np.arange(len(grams)), 1
        while width < span:  # the least of ever wider spans, leftmost of equals
            step = min(width, span - width)
            left, right = slice(None, max(0, len(best) - step)), slice(step, None)
            worse = best[right] < best[left]
            best, at = np.where(worse, best[right], best[left]), np.where(worse, at[right], at[left])
            width += step
        starts = np.arange(len(best))
        text = words.text_of()[:len(best)]
        inside = starts + window <= words.first[1:][text]
        starts, text, at = starts[inside], text[inside], at[inside]
        new = np.ones(len(starts), bool)
        new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
        begins = np.flatnonzero(new)
        self.start = starts[begins]
        self.end = starts[np.concatenate((begins[1:], [len(starts)])) - 1] if len(starts) else starts
        self.anchor = grams[at[begins]]
        self.first = np.searchsorted(text[begins], np.arange(len(words.first)))


def _summarise(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            found = Stretches(words, window)
            content = range_hashes(words.hash, found.start, found.end + window)
            plain = [b" ".join((text or "").encode().split()) for text in batch.column("text").to_pylist()]
            lists = [pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array(x.view(np.int64))) for x in (found.anchor, content)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.diff(words.first).astype(np.int64)),
                 pa.array([hashlib.sha256(text).hexdigest() for text in plain]), *lists],
                ["doc_id", "text_hash", "n_words", "sha256", "anchors", "contents"])

    return run


def _windows(window: int):
    """The windows of stretches that differ from others with their anchor, of which half the bits do beside the window's own hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            found, grams = Stretches(words, window), words.grams(window)
            chosen = [found.first[i] + np.array(part, np.int64) for i, part in enumerate(batch.column("mixed").to_pylist())]
            chosen = np.concatenate([*chosen, np.empty(0, np.int64)])
            sizes = found.end[chosen] - found.start[chosen] + 1
            at = np.repeat(found.start[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            text = words.text_of()[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), batch.column("text_hash").take(pa.array(text)), pa.array((at - words.first[text]).astype(np.int32)),
                 pa.array(np.repeat(found.anchor[chosen], sizes).astype(np.uint32).view(np.int32)), pa.array(grams[at].view(np.int64))],
                ["doc_id", "text_hash", "at", "anchor", "content"])

    return run


def locate(words: np.ndarray, phrases: list[int], window: int) -> np.ndarray:
    """Mark every word that lies in an occurrence of the phrases that start at ``phrases``."""
    covered = np.zeros(len(words) + 1, np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    _, ids = np.unique(words, return_inverse=True)
    ids = tuple(ids.tolist())
    for start in phrases:
        automaton.add_word(ids[start:start + window])
    automaton.make_automaton()
    ends = np.array([end for end, _ in automaton.iter(ids)], np.int64) + 1
    np.add.at(covered, ends - window, 1)
    np.add.at(covered, ends, -1)
    return np.cumsum(covered[:-1]) > 0


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            found = Stretches(words, window)
            recurs = np.zeros(len(words.hash) + 1, bool)
            for i, (whole, single) in enumerate(zip(batch.column("whole").to_pylist(), batch.column("windows").to_pylist())):
                for stretch in whole:
                    recurs[found.start[found.first[i] + stretch]:found.end[found.first[i] + stretch] + 1] = True
                recurs[words.first[i] + np.array(single or [], np.int64)] = True
            # Windows a window apart, and the last, cover all words of a run of recurring windows.
            edges = np.flatnonzero(np.diff(np.concatenate(([False], recurs))))
            phrases = [at for a, b in zip(edges[::2], edges[1::2]) for at in (*range(a, b, window), b - 1)]
            # Texts are kept apart by a word of their own, so that no phrase matches across two.
            text = words.text_of()
            gone = locate(np.insert(words.hash, words.first[1:-1], np.arange(len(words.first) - 2, dtype=np.uint64)),
                          [int(at + text[at]) for at in phrases], window) if phrases else np.zeros(len(words.hash) + len(words.first) - 2, bool)
            rows = []
            for i, raw in enumerate(batch.column("text").to_pylist()):
                lost = gone[words.first[i] + i:words.first[i + 1] + i]
                rows.append((int(lost.sum()), b" ".join(compress((raw or "").encode().split(), ~lost)).decode()))
            removed, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "text_hash", "n_removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Words are runs of characters other than the space and 0x09 to 0x0D.  Whole
    texts are judged as given, not on what is left.  Returns one row per
    document: ``doc_id, n_words, n_removed, kept_sha256`` (of the kept words,
    joined by one space)``, kept`` (these words; null where no word goes)``,
    text_hash`` (``xxhash64`` of the given text).  Null texts and those shorter
    than a window lose nothing.  Rows without a ``doc_id`` take no part;
    repeated rows repeat each other's windows.
    """
    run = RunFolder(docs.sparkSession, "repeated-phrases")
    row = ["doc_id", "text_hash"]
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    summary = run.keep(rows.mapInArrow(
        _summarise(window), "doc_id long, text_hash long, n_words long, sha256 string, anchors array<long>, contents array<long>"), "summary")
    stretches = (summary.select(*row, F.posexplode(F.arrays_zip("anchors", "contents")).alias("stretch", "at"))
                 .select(*row, "stretch", F.col("at.anchors").alias("anchor"), F.col("at.contents").alias("content")))
    shared = (stretches.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("least"), F.max("content").alias("most"))
              .where("n > 1").select("anchor", (F.col("least") != F.col("most")).alias("differ")))
    by_doc = (stretches.select(*row, "stretch", "anchor").join(shared, "anchor").groupBy(row)
              .agg(F.collect_list(F.when(~F.col("differ"), F.col("stretch"))).alias("whole"),
                   F.collect_list(F.when(F.col("differ"), F.col("stretch"))).alias("mixed")))
    held = run.keep(rows.join(by_doc, row), "held")

    windows = run.keep(held.where(F.size("mixed") > 0).select(*row, "text", "mixed").mapInArrow(
        _windows(window), "doc_id long, text_hash long, at int, anchor int, content long"), "windows")
    recurring = windows.groupBy("anchor", "content").count().where("count > 1").select("anchor", "content")
    # Each table written ends a query, so that the shuffles of windows, of texts and of the caller's own joins don't fill disks together.
    single = run.keep(windows.join(recurring, ["anchor", "content"]).groupBy(row).agg(F.collect_list("at").alias("windows")), "single")
    cut = run.keep(held.select(*row, "text", "whole").join(single, row, "left").where((F.size("whole") > 0) | F.col("windows").isNotNull())
                   .mapInArrow(_remove(window), "doc_id long, text_hash long, n_removed long, kept string")
                   .withColumn("kept_sha256", F.sha2("kept", 256)).dropDuplicates(row), "cut")
    return (summary.select(*row, "n_words", "sha256").join(cut, row, "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), "kept", "text_hash"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document before and after, and the digest of what is kept."""
    return remove_repeats(read(spark, data_dir, "documents")).drop("kept", "text_hash")
