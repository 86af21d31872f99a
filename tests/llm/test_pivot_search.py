import random

import pytest
from pyspark.sql import functions as F

from featurewright.llm import pivot_search


def expected(rows, k):
    usable = {i: v for i, v in rows if i is not None and v and None not in v}
    out = []
    for q in (i for i in usable if i % 5 == 0):
        scores = sorted((-sum(map(int.__mul__, map(int, usable[q]), map(int, v))), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(8192, 1024), (7, 11)])
def test_search_equals_brute_force(spark, blocks):
    rnd = random.Random(8)
    rows = [(i, [float(rnd.randrange(-60, 60)) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[i % 7][1]) for i in range(300, 340)]  # ties
    rows += [(400, None), (401, []), (405, [1.0, None]), (410, [2.0, 3.0]), (411, [1.0, 1.0]), (415, [0.0] * 8)]
    rows += [rows[10], rows[11], (None, rows[1][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>").withColumns({"score": F.lit("x"), "width": F.lit("y")})
    found = pivot_search.top_k(vectors, F.col("vec_id") % 5 == 0, query_block=blocks[0], vector_block=blocks[1])
    assert sorted(tuple(row) for row in found.collect()) == expected(rows, 5)


def test_few_or_no_rows(spark):
    def search(rows):
        return pivot_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 5 == 0).collect()

    assert search([]) == search([(5, [1.0])]) == search([(1, [1.0]), (2, [1.0])]) == []
    assert search([(5, [2.0]), (1, [3.0])]) == [(5, 1, 1, 6)]
