"""Exact deduplication with disk-backed streaming state.

Fingerprints of documents are a stream.  A keyed state without expiry holds,
for each SHA-256 digest, the greatest document id, the file that holds its
content and the number of rows seen.  State lives in RocksDB and is saved under
the shared checkpoint folder, so it outgrows memory and survives lost
executors.  Rows whose digest was already known are hits; their full bytes are
compared with those of the kept document before they count as copies.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.llm.tables import RunFolder, read

#: State on disk; each store is closed after its commit, as an open one holds megabytes even when nearly empty.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def known_digests(spark: SparkSession, feed: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Bring the digest state under ``folder`` up to date with the fingerprint files in ``feed``.

    Call it again after new files have arrived: only they are read.  Returns one
    row per digest: ``digest, keep_id, keep_file, seen``.
    """
    schema = "digest binary, doc_id bigint, file string"
    stream = spark.readStream.schema(schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    state = (stream.parquet(feed).groupBy("digest")
             .agg(F.max("doc_id").alias("keep_id"), F.max(F.struct("doc_id", "file")).alias("place"),
                  F.count("*").alias("seen"))
             .select("digest", "keep_id", F.col("place.file").alias("keep_file"), "seen"))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/known/batch={batch_id}")

    with _state_on_disk(spark):
        (state.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state")
         .foreachBatch(save).trigger(availableNow=True).start().awaitTermination())
    # Ids and counts of a digest only grow, so its newest version has the maxima.
    return (spark.read.schema("digest binary, keep_id bigint, keep_file string, seen bigint, batch int")
            .parquet(f"{folder}/known").groupBy("digest")
            .agg(F.max("keep_id").alias("keep_id"), F.max("seen").alias("seen"),
                 F.max(F.struct("keep_id", "keep_file")).alias("place"))
            .select("digest", "keep_id", "seen", F.col("place.keep_file").alias("keep_file")))


def exact_copies(docs: DataFrame, digest_bytes: int = 32, files_per_batch: int | None = None) -> DataFrame:
    """Group documents with identical text; the greatest ``doc_id`` of a group stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty.  Rows without a ``doc_id`` take no part; repeated rows
    are copies of each other, which stay or go together.  Returns one row per
    row: ``doc_id, keep_id, group_size, kept, text_sha256, keep_file`` (the file
    holding the kept text; empty if the frame isn't read from files).  An empty
    table gives no rows.  ``digest_bytes`` shortens the state's key; results
    don't depend on it, as bytes decide.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id IS NOT NULL")
    run = RunFolder(spark, "exact-copies")
    text = F.coalesce("text", F.lit(""))
    prints = run.keep(docs.select(F.unhex(F.sha2(text, 256)).alias("sha"), "doc_id", F.input_file_name().alias("file")), "prints")
    keyed = prints.select(F.substring("sha", 1, digest_bytes).alias("digest"), "doc_id", "file", "sha")
    feed = f"{run.path}/feed"
    keyed.select("digest", "doc_id", "file").write.parquet(feed)
    known = known_digests(spark, feed, run.path, files_per_batch)
    marked = run.keep(keyed.select("digest", "doc_id", "sha").join(known, "digest"), "marked")

    hits = marked.where("seen > 1").select("doc_id", "sha", "digest", "keep_id").distinct()
    texts = run.keep(docs.select("doc_id", text.alias("text")).join(hits, "doc_id").where(F.unhex(F.sha2("text", 256)) == F.col("sha")), "hit_texts")
    kept = texts.where("doc_id = keep_id").groupBy("digest").agg(F.min("text").alias("kept_text"))
    # Bytes that differ under one digest get a part of their own: 0 is the kept text's part.
    checked = run.keep(texts.join(kept, "digest").select(
        "doc_id", "sha", "digest", F.when(F.col("text") == F.col("kept_text"), F.lit("")).otherwise(F.sha2("text", 512)).alias("part")),
        "checked")
    groups = checked.groupBy("digest", "part").agg(F.max("doc_id").alias("group_keep"), F.count("*").alias("group_size"))
    copies = checked.distinct().join(groups, ["digest", "part"]).select("doc_id", "sha", "group_keep", "group_size")
    return (marked.join(copies, ["doc_id", "sha"], "left")
            .withColumn("keep_id", F.coalesce("group_keep", "doc_id"))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (F.col("keep_id") == F.col("doc_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"), "keep_file"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it and its group's size."""
    return exact_copies(read(spark, data_dir, "documents"))
