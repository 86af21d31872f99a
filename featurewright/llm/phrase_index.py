"""Search for phrases in a corpus with a positional inverted index.

The index is cut into segments of a few million words.  A segment stores, for
each term in it, the sorted places where the term occurs; whole documents lie
in a segment one after another, with a gap that no phrase can bridge.

A phrase is searched from its rarest term in the segment.  Each place of that
term gives one place where the phrase may start, and the places of the next
rarest term, moved by the distance of the two, must agree, and so on until no
start is left or all terms have agreed.  With ``slack``, a term may stand up to
so many places before or after the one where the phrase has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.llm.tables import RunFolder, pieces, read
from featurewright.llm.words import Words

#: Words are runs of digits, letters a to z and all bytes of characters beyond ASCII, after lower-casing.
BLANKS = np.ones(256, bool)
BLANKS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
#: Words of a segment; a longer document has a segment of its own.
SEGMENT = 1 << 21
#: Starts that are tried at once.
TRIED = 1 << 21

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
INDEX = "segment long, doc_ids array<long>, lengths array<long>, terms binary, counts binary, places binary"


def _index(gap: int):
    """Documents as index segments; ``places`` are stored as steps from one to the next, which compress well."""

    def segment(number: int, ids: list, hashes: list[np.ndarray]) -> pa.RecordBatch:
        lengths = np.array([len(x) for x in hashes], np.int64)
        words = np.concatenate([np.empty(0, np.uint64), *hashes])
        place = np.arange(len(words)) + np.repeat(np.arange(1, len(lengths) + 1) * gap, lengths)
        order = np.argsort(words, kind="stable")
        terms, counts = np.unique(words, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())), pa.array([terms.tobytes()], pa.binary()),
             pa.array([counts.astype(np.int64).tobytes()], pa.binary()), pa.array([np.diff(place[order], prepend=0).astype(np.int32).tobytes()], pa.binary())],
            ["segment", "doc_ids", "lengths", "terms", "counts", "places"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, hashes, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in (part for whole in batches for part in pieces([whole], "text")):
            words = Words(batch.column("text"), lower=True, blanks=BLANKS)
            ids += batch.column("doc_id").to_pylist()
            hashes += np.split(words.hash, words.first[1:-1])
            size += len(words.hash)
            if size >= SEGMENT:
                yield segment(number, ids, hashes)
                number, ids, hashes, size = number + 1, [], [], 0
        if ids:
            yield segment(number, ids, hashes)

    return build


class Segment:
    """One segment of the index, ready to be searched."""

    def __init__(self, doc_ids: list, lengths: np.ndarray, terms: bytes, counts: bytes, places: bytes, gap: int):
        self.doc_ids, self.lengths = doc_ids, lengths
        self.terms = np.frombuffer(terms, np.uint64)
        self.first = np.concatenate((np.zeros(1, np.int64), np.cumsum(np.frombuffer(counts, np.int64))))
        self.places = np.cumsum(np.frombuffer(places, np.int32), dtype=np.int64)
        #: Term and place in one number, so that a binary search finds a place in a term's list.
        self.width = int(lengths.sum()) + gap * (len(lengths) + 2)
        self.keys = np.repeat(np.arange(len(self.terms)) * self.width, np.diff(self.first)) + self.places
        self.starts = np.cumsum(lengths) - lengths + np.arange(1, len(lengths) + 1) * gap

    def find(self, phrases: np.ndarray, sizes: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a phrase starts: numbers of phrases, and places.

        A row of ``phrases`` holds the term hashes of one phrase, of which the first ``sizes`` count.
        """
        if not len(self.terms) or not len(phrases):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        used = np.arange(phrases.shape[1]) < sizes[:, None]
        term = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        known = (self.terms[term] == phrases) | ~used
        count = np.where(used, self.first[term + 1] - self.first[term], np.iinfo(np.int64).max)
        rarity = np.argsort(count, axis=1, kind="stable")
        may = np.flatnonzero(known.all(1))
        out = []
        # The rarest terms give the starts to try, in blocks of bounded size.
        block = np.cumsum(np.take_along_axis(count, rarity[:, :1], 1)[may, 0]) // TRIED
        for own in np.split(may, np.flatnonzero(np.diff(block)) + 1):
            offset = rarity[own, 0]
            rarest = term[own, offset]
            size = self.first[rarest + 1] - self.first[rarest]
            phrase = np.repeat(own, size)
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(self.first[rarest], size)
            start = self.places[at] - np.repeat(offset, size)
            for turn in range(1, phrases.shape[1]):
                offset = rarity[phrase, turn]
                wanted = term[phrase, offset] * self.width + start + offset
                near = np.searchsorted(self.keys, wanted - slack)
                agree = (self.keys[np.minimum(near, len(self.keys) - 1)] <= wanted + slack) & (near < len(self.keys))
                agree |= turn >= sizes[phrase]
                phrase, start = phrase[agree], start[agree]
            out.append((phrase, start))
        return tuple(np.concatenate(part) for part in zip(*out))


def _phrases(window: int):
    """Items as blocks of phrases: every ``window`` consecutive words of an item, or all words of a shorter one."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces([whole], "text", 1 << 19)):
            words, ids, sizes, rows = Words(batch.column("text"), lower=True, blanks=BLANKS), [], [], []
            for item, a, b in zip(batch.column("item_id").to_pylist(), words.first[:-1], words.first[1:]):
                for at in range(a, max(b - window + 1, min(a + 1, b))):
                    own = words.hash[at:min(at + window, b)]
                    ids.append(item)
                    sizes.append(len(own))
                    rows.append(np.pad(own, (0, window - len(own))))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids], pa.list_(pa.string())), pa.array([np.array(sizes, np.int64).tobytes()], pa.binary()), pa.array([np.concatenate(rows).tobytes()], pa.binary())],
                    ["items", "sizes", "phrases"])

    return build


def covered(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join spans, sorted by their starts, that overlap or touch."""
    reach = np.maximum.accumulate(ends)
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    return starts[new], reach[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(starts) - 1]))]


def _search(window: int, gap: int, slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row] for name in batch.schema.names}
                segment = Segment(cell["doc_ids"].values, cell["lengths"].values.to_numpy(), *(cell[c].as_py() for c in ("terms", "counts", "places")), gap)
                sizes = np.frombuffer(cell["sizes"].as_py(), np.int64)
                phrase, start = segment.find(np.frombuffer(cell["phrases"].as_py(), np.uint64).reshape(-1, window), sizes, slack)
                doc = np.searchsorted(segment.starts, start + slack, "right") - 1
                order = np.lexsort((start, doc))
                phrase, start, doc = phrase[order], start[order], doc[order]
                items, edges = np.array(cell["items"].as_py(), object), np.flatnonzero(np.diff(doc, prepend=-1, append=-1))
                rows = []
                for a, b in zip(edges[:-1], edges[1:]):
                    first = segment.starts[doc[a]]
                    spans = covered(np.maximum(start[a:b] - slack - first, 0), np.minimum(start[a:b] + sizes[phrase[a:b]] + slack - first, segment.lengths[doc[a]]))
                    rows.append((cell["segment"].as_py(), int(doc[a]), [{"start": s, "end": e} for s, e in zip(*(x.tolist() for x in spans))],
                                 sorted({item for item in items[np.unique(phrase[a:b])] if item is not None})))
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                     pa.array(columns[2], SPANS), pa.array(columns[3], pa.list_(pa.string()))],
                    ["segment", "number", "spans", "items"])

    return run


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each document's sorted spans, which overlap where several blocks of phrases have found some."""
    for batch in batches:
        spans = []
        for cell in batch.column("spans"):
            starts, ends = covered(*(cell.values.field(side).to_numpy() for side in ("start", "end")))
            spans.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())])
        yield batch.set_column(batch.schema.get_field_index("spans"), "spans", pa.array(spans, SPANS))


def find_phrases(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Find every run of ``window`` words of ``items`` in ``docs``, exactly or, with ``slack``, nearly.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns are ignored.  An item with fewer words is one phrase, one
    without words none.  Returns one row per row of ``docs``: ``doc_id,
    n_words, spans`` (word places ``start`` to before ``end`` that phrases
    cover, in order; with slack, where their words may stand) and ``items``
    (the sorted, distinct ids, as text, of the items found).  A null text has
    no words.  Repeated items count once; one without an id is searched for, but
    not listed.
    """
    run = RunFolder(docs.sparkSession, "phrase-index")
    gap = window + 2 * slack + 1
    index = run.keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_index(gap), INDEX), "index")
    phrases = run.keep(items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        _phrases(window), "items array<string>, sizes binary, phrases binary"), "phrases")
    # Every segment meets every block of phrases; both hold as much as fits a task.
    found = index.crossJoin(phrases).mapInArrow(
        _search(window, gap, slack), "segment long, number int, spans array<struct<start: long, end: long>>, items array<string>")
    found = (found.groupBy("segment", "number").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
                                                    F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
             .mapInArrow(_joined, found.schema))
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("number", "doc"))
    return (rows.join(found, ["segment", "number"], "left")
            .select(F.col("doc.doc_ids").alias("doc_id"), F.col("doc.lengths").alias("n_words"),
                    *[F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("spans", "items")]))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what it shares with the benchmark: words covered by common runs of ten words, and the items."""
    found = find_phrases(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
