"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns what
goes on; ``run`` writes every result to the shared run folder before the next
stage reads it, so a lost executor costs no finished stage.  Rows with one
``doc_id`` are one document, which stays or goes as a whole; rows without a
``doc_id`` can't be judged and pass on as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.llm import exact_copies, jaccard_join, language_id, packing, repeated_phrases
from featurewright.llm.tables import RunFolder, read


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any recognisable language, such as empty ones; without labels to learn from, those without a letter."""
    model = language_id.train(docs.where(~language_id.held_out()))
    if model.languages:
        none = language_id.identify(docs, model).where("lang_pred = 'und'").select("doc_id")
    else:
        none = docs.where(F.col("text").isNull() | ~F.col("text").rlike(r"\p{L}")).select("doc_id")
    return docs.join(none, "doc_id", "left_anti").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with identical text."""
    copies = exact_copies.exact_copies(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by near-identical text."""
    copies = jaccard_join.similar_components(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that recur across the corpus; documents that hold nothing else go."""
    cut = repeated_phrases.remove_repeats(docs).where("n_removed > 0").select("doc_id", "text_hash", "kept").distinct()
    same = (docs["doc_id"] == cut["doc_id"]) & (F.xxhash64(docs["text"]) == cut["text_hash"])
    text = F.coalesce(cut["kept"], docs["text"])
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    rest = docs.join(cut, same, "left").where(cut["kept"].isNull() | (cut["kept"] != ""))
    return rest.select([changed.get(name, docs[name]).alias(name) for name in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences of at most 4096 tokens."""
    return packing.pack(docs, packing.read_tokenizer())


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    folder = RunFolder(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = folder.keep(stage(spark, docs, data_dir), f"stage_{number}")
    return docs
