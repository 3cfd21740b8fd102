"""The corpus operators applied to whole tables: functions of a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (bm25, chat, decontamination, perplexity, pieces, quality, secrets, simhash, toxicity, tree_search, vector_codes, warc,
                            wavelet)
from ledgerline.llm.tables import corpus_table, stored


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(corpus_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from the labelled ones outside the held-out part."""
    return toxicity.score_documents(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it is covered."""
    return decontamination.benchmark_matches(corpus_table(spark, root, "documents"),
                                             corpus_table(spark, root, "benchmark"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, with those in encoded parts at their places in the text."""
    return secrets.find_secrets(corpus_table(spark, root, "documents"))


def sentencepiece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.encode_documents(corpus_table(spark, root, "documents"), pieces.read_model())


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back: its payload and whether it is stored or a revisit."""
    return warc.archive_pages(corpus_table(spark, root, "pages"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """The logged conversations that no longer one continues, as training texts."""
    return chat.format_conversations(corpus_table(spark, root, "conversations"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labelled ones outside the held-out part."""
    return quality.score_documents(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of every document, written as wavelet matrices and read back."""
    return wavelet.encode_and_index(corpus_table(spark, root, "documents"), wavelet.read_tokenizer())


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents by BM25 for the whole text of every document whose id is divisible by 100."""
    docs = corpus_table(spark, root, "documents")
    asked = docs.where(F.col("doc_id") % 100 == 0)
    return bm25.search(docs, asked.select(F.col("doc_id").alias("query_id"), "text"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of all that rank highest for each benchmark item."""
    return tree_search.search(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether it passes the rules for length, repetition and perplexity."""
    return perplexity.judge(corpus_table(spark, root, "documents"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding as a short code, with its error and the summed error of all embeddings of its label."""
    coded, books = vector_codes.code_vectors(corpus_table(spark, root, "embeddings"), keep=["label"])
    coded = stored(coded, "vector-codes")
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.checksum(books)).alias("codebooks_sha256"))
