"""Language identification of whole texts, span by span.

Letters are cut into words of one script.  The script narrows a word's
candidate languages, letter trigrams score the candidates, and a Viterbi pass
over the words, where changing the language costs a penalty, labels the spans
of mixed-language text.  The text's language is the one with most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.llm.tables import pieces, read

#: Code-point ranges of scripts; letters elsewhere are of script 0, "other".
SCRIPTS = [
    ("Latin", 0x41, 0x24F), ("Latin", 0x1E00, 0x1EFF), ("Greek", 0x370, 0x3FF), ("Cyrillic", 0x400, 0x52F),
    ("Hebrew", 0x590, 0x5FF), ("Arabic", 0x600, 0x77F), ("Devanagari", 0x900, 0x97F), ("Thai", 0xE00, 0xE7F),
    ("Kana", 0x3040, 0x30FF), ("Han", 0x3400, 0x9FFF), ("Hangul", 0xAC00, 0xD7AF),
]
SCRIPT_NAMES = ["other", *dict.fromkeys(name for name, _, _ in SCRIPTS)]
BUCKETS = 1 << 15


@dataclass
class LanguageModel:
    """``letters``: log-probability of each trigram bucket by language; ``allowed``: languages by script."""

    languages: list[str]
    letters: np.ndarray
    allowed: np.ndarray
    switch: float


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: its lower-case code point, and 1 + its script for letters, else 0."""
    low = np.arange(0x110000, dtype=np.uint32)
    script = np.zeros(0x110000, np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            script[i] = 1
            if len(c.lower()) == 1:
                low[i] = ord(c.lower())
    for name, first, last in SCRIPTS:
        part = script[first:last + 1]
        part[part > 0] = 1 + SCRIPT_NAMES.index(name)
    return low, script


class Letters:
    """Several texts as arrays: script and trigram bucket by character, and words by text."""

    def __init__(self, texts: list[str | None]):
        low, scripts = _characters()
        joined = " ".join(text or "" for text in texts) + " "
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.starts = np.concatenate(([0], np.cumsum([len(text or "") + 1 for text in texts])))
        self.script = scripts[points]
        letter = np.where(self.script > 0, low[points], 0).astype(np.uint64)
        before, after = np.concatenate(([0], letter[:-1])).astype(np.uint64), np.concatenate((letter[1:], [0])).astype(np.uint64)
        mixed = before * np.uint64(0x9E3779B97F4A7C15) + letter * np.uint64(0xC2B2AE3D27D4EB4F) + after * np.uint64(0x165667B19E3779F9)
        self.bucket = ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(49)).astype(np.int32)
        change = np.flatnonzero(np.diff(self.script)) + 1
        edges = np.concatenate(([0], change, [len(points)]))
        is_word = self.script[edges[:-1]] > 0
        self.word_start, self.word_end = edges[:-1][is_word], edges[1:][is_word]
        #: Words of text i are first_word[i] to first_word[i + 1].
        self.first_word = np.searchsorted(self.word_start, self.starts)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram buckets (from 0) and scripts (below 0) counted by language."""
    totals: dict[str, np.ndarray] = {}
    for batch in pieces(batches, "text"):
        texts, languages = Letters(batch.column("text").to_pylist()), batch.column("lang").to_pylist()
        for i, language in enumerate(languages):
            part = slice(texts.starts[i], texts.starts[i + 1])
            of = totals.setdefault(language, np.zeros(BUCKETS + len(SCRIPT_NAMES) + 1, np.int64))
            script = texts.script[part]
            of[:BUCKETS] += np.bincount(texts.bucket[part][script > 0], minlength=BUCKETS)
            of[BUCKETS:] += np.bincount(script, minlength=len(SCRIPT_NAMES) + 1)
    for language, of in totals.items():
        at = np.flatnonzero(of)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(of[at])],
                                         ["lang", "at", "n"])


def train(labelled: DataFrame, max_documents: int = 200_000, switch: float = 12.0, least_script_share: float = 0.01) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of ``labelled``; rows with a null in either don't count.

    At most about ``max_documents`` rows are used, chosen by a hash of their
    text.  A language is a candidate for a script that holds at least
    ``least_script_share`` of its letters.  No rows give a model of no languages.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, max_documents / max(1, rows.count()))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    found = rows.mapInArrow(_counts, "lang string, at int, n long").groupBy("lang", "at").agg(F.sum("n").alias("n")).collect()
    languages = sorted({row.lang for row in found})
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_NAMES) + 1))
    for row in found:
        counts[languages.index(row.lang), row.at] = row.n
    trigrams, scripts = counts[:, :BUCKETS], counts[:, BUCKETS + 1:]
    smooth = trigrams + 0.5
    letters = np.log(smooth / smooth.sum(1, keepdims=True)).T.astype(np.float32)
    allowed = (scripts >= least_script_share * np.maximum(1, scripts.sum(1, keepdims=True))).T
    allowed[~allowed.any(1)] = True  # a script that no language uses excludes none
    return LanguageModel(languages, letters, np.vstack([np.ones((1, len(languages)), bool), allowed]), switch)


def best_path(scores: np.ndarray, switch: float) -> np.ndarray:
    """The labelling of rows with the greatest sum of scores less ``switch`` for every change of label."""
    total, back = scores[0].astype(float), np.zeros(scores.shape, np.int32)
    own = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(total.argmax())
        change = total < total[top] - switch
        back[i] = np.where(change, top, own)
        total = np.where(change, total[top] - switch, total) + scores[i]
    path = np.empty(len(scores), np.int32)
    path[-1] = int(total.argmax())
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def label_texts(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float, list[dict]]]:
    """Language, score and spans of each text."""
    if not model.languages:
        return [("und", 0.0, [])] * len(texts)
    chars = Letters(texts)
    if not len(chars.word_start):
        return [("und", 0.0, [])] * len(texts)
    letters = np.where(chars.script[:, None] > 0, model.letters[chars.bucket], 0)
    sums = np.add.reduceat(letters, np.ravel(np.column_stack((chars.word_start, chars.word_end))), axis=0)[::2].astype(float)
    sums[~model.allowed[chars.script[chars.word_start]]] -= 1e4
    sizes = chars.word_end - chars.word_start
    first = chars.first_word
    filled = np.flatnonzero(np.diff(first))
    totals = np.zeros((len(texts), len(model.languages)))
    totals[filled] = np.add.reduceat(sums, first[filled], axis=0)
    top = totals.argmax(1)
    # One language throughout is the best path if no stretch of words gains more than a switch costs, nor a stretch from
    # the text's start and one up to its end together: a path that leaves it out saves one switch between these.
    # Running sums find the best stretch of all texts at once; each text starts far below the one before.
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    gain = sums - sums[np.arange(len(sums)), top[text_of]][:, None]
    running = np.vstack([np.zeros((1, gain.shape[1])), np.cumsum(gain, axis=0)])
    shift = (text_of * (2 * np.abs(running).max() + 1))[:, None]
    lowest = np.minimum.accumulate(running[:-1] - shift, axis=0)
    stretch = (running[1:] - shift - lowest).max(1)
    mixed = np.zeros(len(texts), bool)
    begin, end = first[filled], first[filled + 1]
    opening = (np.maximum.reduceat(running[1:], begin, axis=0) - running[begin]).max(1)
    closing = (running[end] - np.minimum.reduceat(running[:-1], begin, axis=0)).max(1)
    mixed[filled] = np.maximum(np.maximum.reduceat(stretch, begin), opening + closing) > model.switch
    out = []
    for i in range(len(texts)):
        a, b = first[i], first[i + 1]
        if a == b:
            out.append(("und", 0.0, []))
            continue
        path = best_path(sums[a:b], model.switch) if mixed[i] else np.full(b - a, top[i])
        share = np.bincount(path, sizes[a:b], len(model.languages))
        chosen = int(share.argmax())
        others = np.delete(totals[i], chosen)
        gap = np.clip(totals[i, chosen] - others.max(), -30, 30) if len(others) and (path == top[i]).all() else 30.0
        edges = np.concatenate(([0], np.flatnonzero(np.diff(path)) + 1, [b - a]))
        spans = [{"start": int(chars.word_start[a + x] - chars.starts[i]), "end": int(chars.word_end[a + y - 1] - chars.starts[i]),
                  "lang": model.languages[path[x]]} for x, y in zip(edges[:-1], edges[1:])]
        out.append((model.languages[chosen], float(share[chosen] / share.sum() / (1 + np.exp(-gap))), spans))
    return out


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, lang_pred, score, spans``: the share of letters in the predicted
    language, lowered where another language fits nearly as well, and the
    code-point spans by language.  A text that is null or has no letter, and any
    text under a model of no languages, gives ``und`` with score 0 and no spans.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            languages, scores, spans = zip(*label_texts(batch.column("text").to_pylist(), model))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(spans, SPANS)], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")


def held_out() -> Column:
    """True for the fifth of documents that training leaves out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents that aren't held out."""
    docs = read(spark, data_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
