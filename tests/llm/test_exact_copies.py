import hashlib
import random
from collections import defaultdict

import duckdb
import pytest

from featurewright.llm import exact_copies
from tests.llm.helpers import documents, odd_texts


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((doc_id, max(groups[text or ""]), len(groups[text or ""]), doc_id == max(groups[text or ""]),
                   hashlib.sha256((text or "").encode()).hexdigest()) for doc_id, text in rows)


@pytest.mark.parametrize("digest_bytes", [32, 1])
def test_groups_equal_brute_force(spark, digest_bytes):
    rnd = random.Random(3)
    texts = odd_texts() + [f"text {i}" for i in range(60)]
    rows = list(enumerate(texts + [rnd.choice(texts) for _ in range(80)] + ["text 1"] * 70))
    rows += [rows[5], rows[5], rows[-1]]  # repeated rows are copies too
    found = exact_copies.exact_copies(documents(spark, rows), digest_bytes=digest_bytes)
    assert sorted(tuple(row)[:5] for row in found.collect()) == expected(rows)


def test_rows_without_id_take_no_part_and_no_rows_give_none(spark):
    assert exact_copies.exact_copies(documents(spark, [(None, "a"), (1, "a")])).select("doc_id", "group_size").collect() == [(1, 1)]
    assert exact_copies.exact_copies(documents(spark, [])).collect() == []


def test_state_takes_up_new_files(spark, scratch):
    feed, folder = f"{scratch}/copies/feed", f"{scratch}/copies/run"
    for ids in ([1, 2], [5], [3]):
        spark.createDataFrame([(bytearray(b"d"), i, f"file{i}") for i in ids], "digest binary, doc_id long, file string").write.mode("append").parquet(feed)
        known = exact_copies.known_digests(spark, feed, folder, files_per_batch=1).collect()
    assert [(row.keep_id, row.keep_file, row.seen) for row in known] == [(5, "file5", 4)]


def test_documents_match_sql(spark, data_root):
    found = exact_copies.find_exact_copies(spark, f"{data_root}/sf0.001").drop("keep_file")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS FROM read_parquet('{data_root}/sf0.001/documents.parquet')")
        assert sorted(map(tuple, found.collect())) == sorted(db.execute(exact_copies.EXACT_COPIES_SQL).fetchall())
