"""Labelled documents for fitting classifiers: the held-out split and the bounded training sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in FOLDS is held out from training.
FOLDS = 5

#: Labelled documents a classifier is fitted on, at most (as an expectation of the hash sample).
MAX_TRAINING_ROWS = 20_000


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept for evaluation: crc32 of its id's text is a multiple of ``FOLDS``.

    A document with a NULL id has no label to learn from and counts as held out.
    """
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def training_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int = MAX_TRAINING_ROWS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of labelled documents that are not held out.

    When more than ``rows`` documents qualify, a hash of the id picks about that many. A document
    with several labels counts as 1 if any of them is 1; rows with a NULL id or label are left out.
    """
    known = (labels.where(F.col(label_col).isNotNull() & ~held_out(id_col))
             .groupBy(F.col(id_col).alias("_id")).agg(F.max(F.col(label_col).cast("int")).alias("label")))
    share = rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.xxhash64("_id") < int(share * 2**64) - 2**63)
    # The sample's size is bounded by ``rows``, so it can go to every executor.
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "_id").select("text", "label")
