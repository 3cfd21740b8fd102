"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a session, the documents that the stage before it kept, and the folder of the tables;
``run`` writes each stage's result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import decontamination, pieces, secrets, simhash, toxicity
from ledgerline.llm.tables import corpus_table, stored


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.drop_toxic(docs, corpus_table(spark, root, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.drop_contaminated(docs, corpus_table(spark, root, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secrets.redact(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return pieces.encode_documents(docs, pieces.read_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of the documents that pass every stage."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
