"""Exact Jaccard join of documents on word n-grams, by grouped prefixes.

1. Documents with equal gram sets collapse into one set.
2. Two similar sets share some of their grams of least hash.  A set with too
   few such grams that occur elsewhere has no partner and drops out here, which
   leaves only the sets that look like copies.
3. Grams of the remaining sets are ordered by magnitude of frequency, rarest first.  Sets
   with the same size and prefix under that order form one group, and only
   groups that share a prefix gram and fit in size become candidates.
4. Members are verified on their whole sets.  First each set meets a pivot for
   each prefix gram, in a few turns, which joins large families in linear work.
   Where two components still share a gram, the members of the smaller one are
   guests of the larger.  Hosts and guests are cut into blocks, and two blocks
   compare all their sets at once; they report one link for each guest, as more
   would join nothing else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.llm.components import components
from featurewright.llm.tables import RunFolder, pieces, read
from featurewright.llm.words import Words, gram_hashes
from featurewright.operators.joins import join_lookup

#: Grams per further gram that the first filter asks for.
SLACK = 16
#: Turns of joining sets through pivots; each leaves less to the last step, which finds every link that is left.
PIVOT_TURNS = 4
#: Sets and grams in a block.
BLOCK_SETS, BLOCK_GRAMS = 256, 1 << 18


def gram_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The distinct word n-grams of each text as sorted hashes; a shorter text is one gram of its own."""
    words = Words(texts, lower=True)
    grams = words.grams(size)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        short = gram_hashes(words.hash[a:b], size)[:1] if b - a < size else None
        out.append(np.unique(grams[a:b - size + 1] if short is None else short).view(np.int64))
    return out


def _signatures(size: int, percent: int):
    """Per document its set's size and key, and the grams of least hash that occur in it alone within the batch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 22):
            sets = gram_sets(batch.column("text"), size)
            ids = batch.column("doc_id").to_numpy()
            keys = [hashlib.blake2b(grams.tobytes(), digest_size=16).digest() for grams in sets]
            first: dict[bytes, int] = {}
            for i in np.argsort(ids, kind="stable"):
                first.setdefault(keys[i], i)
            kept = sorted(first.values())
            parts = [sets[i][:len(sets[i]) - -(-percent * len(sets[i]) // 100) + 1 + len(sets[i]) // SLACK] for i in kept]
            grams, owner = np.concatenate([*parts, np.empty(0, np.int64)]), np.repeat(kept, [len(part) for part in parts])
            values, at, counts = np.unique(grams, return_inverse=True, return_counts=True)
            shared = counts[at] > 1
            alive = np.bincount(owner[shared], minlength=len(ids)) if len(owner) else np.zeros(len(ids), np.int64)
            # Grams met here more than once are known to be shared; one row tells the other batches.
            alone = np.split(grams[~shared], np.cumsum(np.bincount(owner[~shared].astype(np.int64), minlength=len(ids)))[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([*ids, None], pa.int64()), pa.array([*map(len, sets), None], pa.int64()), pa.array([*keys, None], pa.binary()),
                 pa.array([*alive, None], pa.int64()), pa.array([*alone, values[counts > 1]], pa.list_(pa.int64()))],
                ["doc_id", "n", "key", "alive", "grams"])

    return sign


def _sets(size: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(gram_sets(batch.column("text"), size), pa.list_(pa.int64()))],
                                             ["id", "grams"])

    return build


def ranked(df: Column, gram: Column) -> Column:
    """A gram as one number that sorts by the power of two that its frequency reaches, then by hash."""
    return F.shiftleft(F.floor(F.log2(df)).cast("long"), 57).bitwiseOR(F.shiftrightunsigned(gram, 7))


def _by_gram(frame: DataFrame, columns: list[str], percent: int) -> DataFrame:
    """A row for each prefix gram; ``left`` counts the set's shared grams from this one on."""
    rows = frame.select(*columns, F.size("prefix").alias("length"), F.posexplode("prefix").alias("at", "gram"))
    return rows.withColumn("left", F.col("length") - F.col("at") + F.ceil(F.col("n") * percent / 100) - 1).drop("length", "at")


def _may_match(a_n: Column, a_left: Column, b_n: Column, b_left: Column, percent: int) -> Column:
    """False if two sets whose first common gram this is have too few grams left to be similar."""
    return (100 + percent) * F.least(a_left, b_left) >= percent * (a_n + b_n)


def _membership(owner: np.ndarray, grams: np.ndarray, wanted: np.ndarray, size: int) -> np.ndarray:
    """A row for each of ``size`` sets with 1 for each wanted gram in it; ``wanted`` is sorted."""
    at = np.minimum(np.searchsorted(wanted, grams), len(wanted) - 1)
    hit = wanted[at] == grams
    out = np.zeros((size, len(wanted)), np.float32)
    out[owner[hit], at[hit]] = 1
    return out


def similar_guests(hosts: pa.StructArray, guests: pa.StructArray, percent: int) -> list[tuple[int, int]]:
    """The ids of each guest that is similar to a host, and of the first such host."""
    sides = []
    for block in (hosts, guests):
        sizes = block.field("grams").value_lengths().to_numpy()
        sides.append((np.repeat(np.arange(len(block)), sizes), block.field("grams").flatten().to_numpy(), sizes))
    (a_owner, a_grams, a_size), (b_owner, b_grams, b_size) = sides
    common = np.intersect1d(a_grams, b_grams)
    shared = np.zeros((len(hosts), len(guests)))
    for at in range(0, len(common), 4096):
        wanted = common[at:at + 4096]
        shared += _membership(a_owner, a_grams, wanted, len(hosts)) @ _membership(b_owner, b_grams, wanted, len(guests)).T
    similar = 100 * shared >= percent * (np.add.outer(a_size, b_size) - shared)
    found = np.flatnonzero(similar.any(0))
    return list(zip(guests.field("id").to_numpy()[found].tolist(), hosts.field("id").to_numpy()[similar.argmax(0)[found]].tolist()))


def _block_links(percent: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for hosts, guests in zip(batch.column("hosts"), batch.column("guests")) for pair in similar_guests(hosts.values, guests.values, percent)]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 2, ["a", "b"])

    return find


def _links_between(meeting: DataFrame, owned: DataFrame, sets: DataFrame, run: RunFolder, percent: int) -> DataFrame:
    """Links ``a, b`` that join the components of each pair ``component, other``, if they have any; ``owned`` has every set's component."""
    sizes = owned.groupBy("component").agg(F.count("*").alias("size"))
    first_hosts = F.col("size") >= F.col("other_size")
    pairs = run.keep(meeting.select("component", "other").distinct().join(sizes, "component").join(sizes.toDF("other", "other_size"), "other")
                     .select(F.when(first_hosts, F.col("component")).otherwise(F.col("other")).alias("host"),
                             F.when(first_hosts, F.col("other")).otherwise(F.col("component")).alias("component")), "meeting")
    guests = pairs.join(owned, "component").select("host", F.lit(1).alias("side"), "id", "n")
    hosts = pairs.select(F.col("host").alias("component")).distinct().join(owned, "component").select(F.col("component").alias("host"), F.lit(0).alias("side"), "id", "n")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_GRAMS)).cast("int").alias("blocks")
    facing = run.keep(guests.union(hosts), "facing")
    dealt = run.keep(facing.join(facing.groupBy("host", "side").agg(blocks), ["host", "side"]).join(sets.select("id", "grams"), "id")
                     .groupBy("host", "side", F.pmod(F.xxhash64("id"), "blocks").alias("block")).agg(F.collect_list(F.struct("id", "grams")).alias("sets")), "blocks")
    one, two = (dealt.where(F.col("side") == side).select("host", F.col("sets").alias(name)) for side, name in enumerate(("hosts", "guests")))
    return one.join(two, "host").select("hosts", "guests").mapInArrow(_block_links(percent), "a long, b long")


def similar_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per document: ``doc_id, n_shingles, component_id`` (the smallest
    ``doc_id`` that links reach) and ``set_id`` (the smallest one with the same
    set).  Null texts and texts without words have no grams and link with nothing.  Rows without a ``doc_id`` take
    no part; repeated rows are copies like any others.
    """
    run = RunFolder(docs.sparkSession, "jaccard-join")
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = run.keep(rows.mapInArrow(_signatures(size, percent), "doc_id long, n long, key binary, alive long, grams array<long>"), "signed")
    known = signed.where("doc_id IS NOT NULL")
    copies = known.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("set_id"))

    # Step 2: how many of a set's first grams occur in another set?
    tokens = signed.select("doc_id", F.explode("grams").alias("gram"))
    elsewhere = (tokens.join(tokens.groupBy("gram").count().where("count > 1").select("gram"), "gram", "left_semi")
                 .where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("more")))
    least = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / SLACK)
    likely = run.keep(known.where("n > 0").select("doc_id", "n", "alive").join(elsewhere, "doc_id", "left")
                      .where(F.col("alive") + F.coalesce("more", F.lit(0)) >= least)
                      .join(copies.select(F.col("set_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id"), "likely")
    sets = run.keep(join_lookup(rows, likely.distinct().withColumn("likely", F.lit(True)), "doc_id").where("likely").select("doc_id", "text")
                    .mapInArrow(_sets(size), "id long, grams array<long>").withColumn("n", F.size("grams")), "sets")

    # Step 3: prefixes, rarest grams first; grams of one set alone come first of all and match nothing.
    members = sets.select("id", "n", F.explode("grams").alias("gram"))
    frequent = members.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    by_rarity = (members.join(frequent, "gram").groupBy("id", "n")
                 .agg(F.sort_array(F.collect_list(ranked(F.col("df"), F.col("gram")))).alias("grams"), (F.sum("df") / F.col("n")).alias("common")))
    length = F.size("grams") - F.ceil(F.col("n") * percent / 100) + 1
    prefixes = run.keep(by_rarity.where(length > 0).select("id", "n", "common", F.slice("grams", F.lit(1), length.cast("int")).alias("prefix")), "by_rarity")
    grouped = prefixes.groupBy("n", "prefix").agg(F.min("id").alias("group"))
    prefixes = run.keep(prefixes.join(grouped, ["n", "prefix"]).select("id", "n", "common", "group", "prefix"), "prefixes")
    groups = prefixes.where("id = group").select("group", "n", "common", "prefix")
    in_group = prefixes.select("group", "id")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs ``a, b`` of sets that are similar."""
        ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("paired", F.lit(True))
        paired = join_lookup(sets, ends, "id").where("paired")  # sets without a pair stay where they are
        left, right = (paired.select(F.col("id").alias(c), F.col("grams").alias(f"{c}_grams")) for c in "ab")
        both = pairs.distinct().join(left, "a").join(right, "b")
        shared = F.size(F.array_intersect("a_grams", "b_grams"))
        union = F.size("a_grams") + F.size("b_grams") - shared
        return run.keep(both.where(100 * shared >= percent * union).select("a", "b"), name)

    # Step 4, first half: the members of a group meet its first, groups meet a pivot for each gram.  The first pivot
    # has the most frequent grams, as the original among its copies has; later ones are drawn anew in every round.
    def ordered(a: Column, b: Column) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    def labelled(frame: DataFrame, node: str, labels: DataFrame | None) -> DataFrame:
        if labels is None:
            return frame.withColumn("component", F.col(node))
        return frame.join(labels.withColumnRenamed("id", node), node, "left").withColumn("component", F.coalesce("component", node))

    labels = links = None
    for turn in range(PIVOT_TURNS):
        placed = _by_gram(labelled(groups, "group", labels), ["group", "n", "common", "component"], percent)
        drawn = F.xxhash64("group", F.lit(turn)) if turn else F.col("common")
        pivots = (placed.groupBy("gram").agg(F.max(F.struct(drawn.alias("drawn"), "group", "n", "left", "component")).alias("pivot"),
                                             F.min("component").alias("least"), F.max("component").alias("most")).where("least < most"))
        fits = (F.col("component") != F.col("pivot.component")) & _may_match(F.col("n"), F.col("left"), F.col("pivot.n"), F.col("pivot.left"), percent)
        met = run.keep(placed.join(pivots, "gram").select("group", F.when(fits, F.col("pivot.group")).alias("partner")).distinct(), f"met_{turn}")
        pairs = met.where("partner IS NOT NULL").select(*ordered(F.col("group"), F.col("partner")))
        if turn == 0:
            pairs = pairs.union(in_group.where("id != group").select(*ordered(F.col("group"), F.col("id"))))
        pairs = run.keep(pairs.distinct(), f"pivot_pairs_{turn}")
        found = verified(pairs, f"pivot_links_{turn}")
        links = found if turn == 0 else links.union(found)
        if found.isEmpty():
            break
        labels = components(links, run, f"pivot_{turn}")
        groups = groups.join(met.select("group").distinct(), "group", "left_semi")  # the others have met all that share their grams

    # Second half: what shares a gram but no component yet.
    owned = run.keep(labelled(prefixes.select("id", "n", "prefix"), "id", labels), "owned")
    placed = _by_gram(owned, ["n", "component"], percent)
    # Components meet at a gram only if their best members there could match.
    apart = placed.groupBy("gram", "component").agg(F.max("left").alias("left"), F.min("n").alias("n"))
    meeting = (apart.join(apart.toDF("gram", "other", "other_left", "other_n"), "gram").where("component < other")
               .where(_may_match(F.col("n"), F.col("left"), F.col("other_n"), F.col("other_left"), percent)))
    links = run.keep(links.union(_links_between(meeting, owned.select("id", "n", "component"), sets, run, percent)), "links")
    of_set = copies.join(components(links, run, "all"), F.col("set_id") == F.col("id"), "left").select("key", "set_id", "component")
    return (known.select("doc_id", "n", "key").join(of_set, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "set_id", "doc_id").alias("component_id"),
                    F.coalesce("set_id", "doc_id").alias("set_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of near copies that it belongs to."""
    return similar_components(read(spark, data_dir, "documents"))
