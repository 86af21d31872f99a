"""A manifest of a dataset: one tree of SHA-256 digests over all its rows.

The rows of each folder (here: each source) are the leaves of a tree, in
``doc_id`` order; every three neighbours have one parent, and the folders'
roots are joined in the same way to one root.  Whoever holds the root can check
a single row with the digests of its siblings alone.

A parent keeps a copy of its hash state from before each child.  To check a
child again, hashing resumes from that copy with the new digest and the
siblings to its right; what lies to its left is never hashed anew.

Trees are cut into blocks of ``3 ** levels`` neighbours.  A task builds the
levels of one block, and the blocks' roots are the leaves of the next turn, so
a folder with most of the rows still spreads over the cluster.  Then the turns
are walked back, which hands each block the siblings above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.llm.tables import RunFolder
from featurewright.operators.joins import join_lookup
from featurewright.operators.ranking import global_positions

CHILDREN = 3
PATH = "array<struct<left: string, right: string>>"


class Slot(NamedTuple):
    """A child's place in its parent: the hash state before it, and its siblings."""

    state: hashlib._Hash
    left: str
    right: str

    def fold(self, digest: str) -> str:
        """The parent's digest if this child had ``digest``."""
        state = self.state.copy()
        state.update((digest + self.right).encode())
        return state.hexdigest()


def slots(path: list[dict]) -> list[Slot]:
    """The places that a stored path describes."""
    return [Slot(hashlib.sha256(at["left"].encode()), at["left"], at["right"]) for at in path]


def parents(digests: list[str]) -> tuple[list[str], list[Slot]]:
    """One level of a tree: the parents' digests, and each child's place."""
    above, places = [], []
    for first in range(0, len(digests), CHILDREN):
        children, state = digests[first:first + CHILDREN], hashlib.sha256()
        for i, child in enumerate(children):
            places.append(Slot(state.copy(), "".join(children[:i]), "".join(children[i + 1:])))
            state.update(child.encode())
        above.append(state.hexdigest())
    return above, places


def tree(digests: list[str], size: int, levels: int) -> tuple[str, list[list[Slot]]]:
    """The root of one block and the places on each level; ``size`` counts the nodes of the whole folder."""
    places = []
    while size > 1 and len(places) < levels:
        digests, level = parents(digests)
        places.append(level)
        size = -(-size // CHILDREN)
    return digests[0], places


def _roots(levels: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_pylist()
            roots = [tree(nodes.values.field("digest").to_pylist(), size, levels)[0] for nodes, size in zip(batch.column("nodes"), sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("folder"), batch.column("block"), pa.array([-(-size // CHILDREN ** levels) for size in sizes], pa.int64()), pa.array(roots, pa.string())],
                ["folder", "at", "size", "digest"])

    return build


def _places(batch: pa.RecordBatch, levels: int) -> Iterator[tuple[dict, list[dict], str, list[list[Slot]]]]:
    """Each block of a batch with its nodes, the root of its folder, and each node's places within the block."""
    for at in range(batch.num_rows):
        row = batch.slice(at, 1).to_pylist()[0]
        root, places = tree([node["digest"] for node in row["nodes"]], row["size"], levels)
        yield row, row["nodes"], row["top"] or root, [[level[i // CHILDREN ** up] for up, level in enumerate(places)] for i in range(len(row["nodes"]))]


def _paths(levels: int):
    """Each node's siblings up to the folder's root, whose digest is ``top``."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, nodes, top, places in _places(batch, levels):
                paths = [[{"left": slot.left, "right": slot.right} for slot in own] + row["path"] for own in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["folder"]] * len(nodes), pa.string()), pa.array([node["at"] for node in nodes], pa.int64()),
                     pa.array(paths, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))), pa.array([top] * len(nodes), pa.string())],
                    ["folder", "at", "path", "top"])

    return walk


def _proofs(levels: int):
    """Each row's proof, and the root that its received copy leads to."""

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, nodes, top, places in _places(batch, levels):
                above, rows = slots(row["path"]), []
                for node, own in zip(nodes, places):
                    proof, folded = hashlib.sha256(), node["received"]
                    for slot in own + above:
                        proof.update((slot.left + slot.right).encode())
                        folded = slot.fold(folded)
                    rows.append((node["doc_id"], node["digest"], top, row["root"], proof.hexdigest(), folded, folded == row["root"]))
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(next(columns), pa.int64()), *map(pa.array, columns)],
                                                 ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return prove


def _blocks(nodes: DataFrame, levels: int, *columns: str) -> DataFrame:
    return (nodes.groupBy("folder", "size", F.floor(F.col("at") / CHILDREN ** levels).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "digest", *columns))).alias("nodes")))


def _above(blocks: DataFrame, largest: int, levels: int, run: RunFolder, name: str) -> DataFrame:
    """For each block the path from its root to the folder's: ``folder, at, path, top``; none where the block is the folder."""
    nodes = run.keep(blocks.mapInArrow(_roots(levels), "folder string, at long, size long, digest string"), f"{name}_roots")
    largest = -(-largest // CHILDREN ** levels)
    if largest <= 1:
        return nodes.select("folder", "at", F.array().cast(PATH).alias("path"), F.col("digest").alias("top"))
    upper = run.keep(_blocks(nodes, levels), f"{name}_blocks")
    above = _above(upper, largest, levels, run, f"{name}_up").withColumnRenamed("at", "block")
    return run.keep(upper.join(above, ["folder", "block"]).mapInArrow(_paths(levels), f"folder string, at long, path {PATH}, top string"), f"{name}_paths")


def leaf(*values: Column) -> Column:
    """Digest of a row: of each value its length in bytes, a colon and the value; a dash for null."""
    parts = [F.concat(F.octet_length(value), F.lit(":"), value) for value in (value.cast("string") for value in values)]
    return F.sha2(F.concat(*[F.coalesce(part, F.lit("-")) for part in parts]), 256)


def manifest(docs: DataFrame, received: Column | None = None, levels: int = 6) -> DataFrame:
    """Digest every row of ``docs`` and prove its place in the dataset.

    ``docs`` needs ``doc_id, source, lang, n_chars`` and ``text``; other
    columns are ignored.  ``received`` is the text as it arrived elsewhere, an
    expression over these columns; each row is then checked with it.  Returns
    one row per row of ``docs``: ``doc_id, leaf, subroot`` (of its source)``,
    root, proof_sha256`` (of its siblings' digests from the leaf up)``,
    folded_root`` (what the received row leads to) and ``verified`` (it leads
    to the root).  Any column may be null; a null source comes first, and so
    does a null ``doc_id``.  Rows with equal ``doc_id`` follow the order of
    their digests, and repeated rows are leaves of their own.
    """
    run = RunFolder(docs.sparkSession, "manifest")
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    # The mark keeps a null source apart from an empty one, and before it.
    folder = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    leaves = run.keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), folder.alias("folder"), leaf(*others, F.col("text")).alias("digest"),
                                  leaf(*others, F.col("text") if received is None else received).alias("received")), "leaves")
    placed = global_positions(leaves, ["folder", "doc_id", "digest"])
    sizes = run.keep(placed.groupBy("folder").agg(F.min("position").alias("first"), F.count("*").alias("size")), "sizes")
    largest, folders = sizes.agg(F.max("size"), F.count("*")).first()
    nodes = join_lookup(placed, sizes, "folder").withColumn("at", F.col("position") - F.col("first"))
    blocks = run.keep(_blocks(nodes, levels, "doc_id", "received"), "blocks")
    above = _above(blocks, largest or 0, levels, run, "row")

    # The folders' roots are the leaves of one more tree.
    tops = global_positions(above.select("folder", "top").distinct(), ["folder"], "at").select(
        F.lit("").alias("folder"), "at", F.lit(folders).alias("size"), F.col("top").alias("digest"), F.col("folder").alias("of"))
    tops = run.keep(tops, "tops")
    upper = run.keep(_blocks(tops, levels), "folder_blocks")
    joined = _above(upper, folders, levels, run, "top").withColumnRenamed("at", "block")
    to_root = run.keep(upper.join(joined, ["folder", "block"]).mapInArrow(_paths(levels), f"folder string, at long, path {PATH}, top string"), "folder_paths")
    to_root = tops.join(to_root, "at").select(F.col("of").alias("folder"), F.col("path").alias("rest"), F.col("top").alias("root"))
    above = (above.withColumnRenamed("at", "block").join(to_root, "folder")
             .select("folder", "block", F.concat("path", "rest").alias("path"), "top", "root"))
    return blocks.join(above, ["folder", "block"]).mapInArrow(
        _proofs(levels), "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
