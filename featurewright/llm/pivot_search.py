"""Exact top-k search by inner product with a pivot table.

Distances from every vector to a fixed set of pivots are computed once.  For a
query, the greatest difference between its own and a candidate's pivot distance
is a lower bound on their distance, hence an upper bound on their inner product.
Candidates are scored in the order of their bounds, until no bound left can
reach the k-th best score.  Queries meet the candidates block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurewright.llm.tables import RunFolder, read


def _top(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best scores, smaller ids first among equals."""
    if len(score) > k:
        near = np.flatnonzero(score >= np.partition(score, -k)[-k])
    else:
        near = np.arange(len(score))
    return near[np.lexsort((ids[near], -score[near]))][:k]


def search_block(query_ids: np.ndarray, queries: np.ndarray, query_pivots: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 pivots: np.ndarray, k: int, step: int = 256) -> list[tuple[int, int, int]]:
    """The k best ``(query_id, vec_id, score)`` of each query in one block of candidates."""
    squares, found = (vectors * vectors).sum(1), []
    for query_id, query, distances in zip(query_ids, queries, query_pivots):
        apart = np.abs(pivots - distances).max(1)
        # 2qv = q^2 + v^2 - |q - v|^2; half a unit of slack covers the rounding of distances.
        bound = ((query * query).sum() + squares - np.square(np.maximum(0, apart - 1e-3))) / 2 + 0.5
        bound[ids == query_id] = -np.inf
        order = np.argsort(-bound, kind="stable")
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        for start in range(0, len(order), step):
            part = order[start:start + step]
            part = part[bound[part] > -np.inf]
            if not len(part) or len(best) == k and bound[part[0]] < best[-1]:
                break
            best_ids, best = np.concatenate((best_ids, ids[part])), np.concatenate((best, vectors[part] @ query))
            top = _top(best, best_ids, k)
            best_ids, best = best_ids[top], best[top]
        found += [(query_id, vec_id, int(score)) for vec_id, score in zip(best_ids, best)]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 16, query_block: int = 8192, vector_block: int = 1024) -> DataFrame:
    """The k vectors with the greatest inner product for each query.

    ``vectors`` needs ``vec_id`` and ``vector`` (an array of whole numbers as
    doubles); other columns are ignored.  Rows whose id is null, or whose vector
    is null, empty or holds a null, take no part; repeated rows count once.  ``is_query`` says which rows are
    queries; each is compared with every row but itself, of its own length.
    Returns ``query_id, rank`` (from 1)``, vec_id, score``; equal scores are
    ranked by ``vec_id``.  No rows or no queries give an empty result.
    """
    spark = vectors.sparkSession
    run = RunFolder(spark, "pivot-search")
    usable = vectors.where("vec_id IS NOT NULL").where(F.size("vector") > 0).where(~F.exists("vector", lambda x: x.isNull()))
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.size("vector").alias("width"), is_query.alias("is_query")).distinct()
    # The vectors with the least hashes are the pivots, for each width.
    chosen: dict[int, np.ndarray] = {}
    by_hash = Window.partitionBy("width").orderBy(F.xxhash64("vec_id"), "vec_id")
    for row in usable.withColumn("at", F.row_number().over(by_hash)).where(F.col("at") <= pivots).select("width", "vector").collect():
        chosen[row.width] = np.vstack([chosen.get(row.width, np.empty((0, row.width))), row.vector])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                matrix = np.vstack(part["vector"].to_numpy())
                far = np.sqrt(np.square(matrix[:, None, :] - chosen[width][None]).sum(2))
                yield part.assign(distances=list(far))

    table = run.keep(usable.mapInPandas(
        measure, "vec_id long, vector array<double>, width int, is_query boolean, distances array<double>"), "pivot_table")
    n_queries, n_vectors = table.where("is_query").count(), table.count()
    query_blocks, vector_blocks = -(-n_queries // query_block) or 1, -(-n_vectors // vector_block) or 1

    def blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    queries = (table.where("is_query").withColumn("q", (own % query_blocks).cast("int")).withColumn("v", blocks(vector_blocks)))
    candidates = table.withColumn("v", (own % vector_blocks).cast("int")).withColumn("q", blocks(query_blocks))

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(given):
            parts = [np.vstack(x[c].to_numpy()) for x in (asked, given) for c in ("vector", "distances")]
            found = search_block(asked["vec_id"].to_numpy(), *parts[:2], given["vec_id"].to_numpy(), *parts[2:], k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    near = queries.groupBy("width", "q", "v").cogroup(candidates.groupBy("width", "q", "v")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all, on components in steps of 1/256."""
    rows = read(spark, data_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return top_k(rows.where(finite).select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)
