"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and accents to plain ones, digits and signs
that stand for letters inside a word to those letters. The lexicon holds word beginnings (a whole
word is its own longest beginning), each weighted by how much more often it starts a word of a toxic
document than of a clean one. Exception phrases are word pairs around a lexicon hit that clean
documents use; a hit inside one does not count. An Aho-Corasick automaton finds both in one pass. The
summed weight of a document's distinct hit words is set against its length by a logistic curve.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labelled import MAX_TRAINING_ROWS, held_out, training_sample
from ledgerline.llm.tables import small_batches, stored

#: Score from which a document counts as toxic.
THRESHOLD = 0.5

#: Lexicon entries unless the caller gives another number, and the bounds of their length in letters.
LEXICON_SIZE = 400
SHORTEST, LONGEST = 3, 14

#: An entry starts words of at least so many toxic documents, so many times as often as in clean ones.
MIN_DOCUMENTS = 3
MIN_RATIO = 5.0

#: Clean documents that use a phrase before it becomes an exception.
MIN_EXCEPTION_DOCUMENTS = 5

#: Cyrillic and Greek letters that look like Latin ones, and letters without a decomposition.
LOOKALIKES = str.maketrans("авекмнорстухіјѕԁԛԝһαβεικνορτυχωıłøđ", "abekmhopctyxijsdqwhabeikvoptuxwilod")

#: Digits and signs read as letters when a letter follows in the same word.
LEET = str.maketrans("0134578@$", "oieastbas")
_LEET_RUN = re.compile(r"[0134578@$]+(?=[a-z])")
_GAP = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """The text's words in folded form, each with a space before and after it."""
    text = (text or "").lower()
    if not text.isascii():
        plain = (c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
        text = "".join(plain).translate(LOOKALIKES)
    text = _LEET_RUN.sub(lambda m: m[0].translate(LEET), text)
    return f" {_GAP.sub(' ', text).strip()} "


@dataclass
class Lexicon:
    """Weighted word beginnings, exception phrases, and the curve that turns hits into a score."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[tuple[str, str, bool]] = field(default_factory=list)  # (first, second, hit is the second)
    curve: tuple[float, float, float] = (-4.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds entries (weight, 0) and exception phrases (None, offset of the hit in the phrase)."""
        if not self.weights:
            return None
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(f" {stem}", (weight, 1 + len(stem)))
        for first, second, late in self.exceptions:
            phrase = f" {first} {second} "
            found.add_word(phrase, (None, len(phrase) - (len(first) + 1 if late else 0)))
        found.make_automaton()
        return found

    def score(self, total: float, words: int) -> float:
        base, slope, length = self.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, base + slope * math.log1p(total) + length * math.log1p(words)))))


def hits(folded: str, automaton: ahocorasick.Automaton | None) -> dict[int, float]:
    """Start of each word that begins with an entry, and the entry's weight; exceptions are left out."""
    if automaton is None:
        return {}
    found: dict[int, float] = {}
    excused = set()
    for end, (weight, back) in automaton.iter(folded):
        if weight is None:
            excused.add(end + 1 - back)
        else:
            found[end + 1 - back] = weight
    return {at: w for at, w in found.items() if at not in excused}


def total_weight(folded: str, automaton: ahocorasick.Automaton | None) -> float:
    """Summed weights of the distinct words that begin with an entry."""
    return sum({folded[at + 1:folded.index(" ", at + 1)]: w for at, w in hits(folded, automaton).items()}.values())


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", rows: int = MAX_TRAINING_ROWS,
        id_col: str = "doc_id", text_col: str = "text", size: int | None = LEXICON_SIZE) -> Lexicon:
    """Learn the lexicon, its exceptions and its curve from labelled documents outside the held-out part.

    The lexicon holds the ``size`` entries with the most evidence, or with None all that qualify; the
    training sample bounds their number.

    Copies would teach their own vocabulary, so of training texts with the same two longest words
    only one is used. Without toxic or without clean examples every score is low.
    """
    small_batches(docs.sparkSession)

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [fold(t) for t in batch.column(0).to_pylist()]
            keys = [" ".join(sorted(set(t.split()), key=lambda w: (len(w), w))[-2:]) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column(1), pa.array(keys, pa.string())],
                                             ["text", "label", "key"])

    sample = training_sample(docs, labels, label_col, rows, id_col, text_col)
    texts = sample.mapInArrow(folded, "text string, label int, key string")
    train = stored(texts.groupBy("key", "label").agg(F.min("text").alias("text")).select("text", "label"),
                   "toxicity-training")
    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return Lexicon()
    lexicon = Lexicon(_weights(train, sizes, size))
    lexicon.exceptions = _exceptions(train, lexicon)
    lexicon.curve = _curve(train, lexicon)
    return lexicon


def _weights(train: DataFrame, sizes: dict[int, int], size: int | None) -> dict[str, float]:
    """At most ``size`` entries by likelihood ratio, longest first among equals; none is the beginning of another."""
    words = (train.select("label", F.explode(F.array_distinct(F.split(F.trim("text"), " "))).alias("word"))
             .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    cuts = F.explode(F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST))))
    stems = (words.where(F.length("word") >= SHORTEST).select("*", cuts.alias("n"))
             .groupBy(F.expr("left(word, n)").alias("stem"))
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    toxic_rate = (F.col("toxic") + 0.1) / sizes[1]
    clean_rate = (F.col("clean") + 0.1) / sizes[0]
    even = (F.col("toxic") + F.col("clean") + 0.2) / (sizes[0] + sizes[1])
    evidence = F.col("toxic") * F.log(toxic_rate / even) + F.col("clean") * F.log(clean_rate / even)
    best = (stems.where((F.col("toxic") >= MIN_DOCUMENTS) & (toxic_rate / clean_rate >= MIN_RATIO))
            .select("stem", F.log(toxic_rate / clean_rate).alias("weight"), F.round(evidence, 6).alias("evidence"))
            .orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem"))
    chosen: dict[str, float] = {}
    beginnings: set[str] = set()
    for row in best.collect():
        stem = row["stem"]
        if stem in beginnings or any(stem[:n] in chosen for n in range(SHORTEST, len(stem))):
            continue
        chosen[stem] = row["weight"]
        beginnings.update(stem[:n] for n in range(SHORTEST, len(stem)))
        if len(chosen) == size:
            break
    return chosen


def _exceptions(train: DataFrame, lexicon: Lexicon) -> list[tuple[str, str, bool]]:
    """Word pairs around a hit that several clean documents use and toxic ones use no more often."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        counts: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = set()
                for at in hits(text, automaton):
                    end = text.index(" ", at + 1)
                    word, before = text[at + 1:end], text[:at].rpartition(" ")[2] if at else ""
                    after = text[end + 1:].split(" ", 1)[0] if end + 1 < len(text) else ""
                    seen |= {(before, word, True)} if before else set()
                    seen |= {(word, after, False)} if after else set()
                counts.update((*pair, label) for pair in seen)
        rows = [(*pair, n) for pair, n in counts.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("first", "second", "late", "label", "n"), r)) for r in rows],
                                         schema=pa.schema([("first", pa.string()), ("second", pa.string()),
                                                           ("late", pa.bool_()), ("label", pa.int32()), ("n", pa.int64())]))

    counted = (train.mapInArrow(pairs, "first string, second string, late boolean, label int, n long")
               .groupBy("first", "second", "late")
               .agg(F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"),
                    F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic")))
    usual = counted.where((F.col("clean") >= MIN_EXCEPTION_DOCUMENTS) & (F.col("clean") >= 5 * F.col("toxic")))
    return [(r["first"], r["second"], r["late"]) for r in usual.orderBy("first", "second", "late").collect()]


def _curve(train: DataFrame, lexicon: Lexicon) -> tuple[float, float, float]:
    """Logistic regression of the label on the logs of summed weight and length, by Newton steps."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([math.log1p(total_weight(t, automaton)) for t in texts]),
                 pa.array([math.log1p(t.count(" ") - 1) for t in texts]), batch.column(1)], ["total", "words", "label"])

    rows = np.array(train.mapInArrow(measured, "total double, words double, label int").collect(), dtype=float)
    x, y = np.column_stack([np.ones(len(rows)), rows[:, :2]]), rows[:, 2]
    beta, ridge = np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + ridge, x.T @ (y - p) - ridge @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(b) for b in beta)


def with_scores(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with its toxicity score (0 to 1) in ``score_col``; NULL and empty texts score as having no hit."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            folded = [fold(t) for t in texts]
            yield pd.Series([lexicon.score(total_weight(t, automaton), t.count(" ") - 1) for t in folded],
                                dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col)))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every document."""
    scored = with_scores(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns kept."""
    kept = with_scores(docs, fit(docs, labels), score_col="_toxicity").where(F.col("_toxicity") < threshold)
    return kept.drop("_toxicity")
