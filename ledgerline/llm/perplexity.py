"""Rules for text quality: plain statistics, and bands of perplexity for each language.

Perplexity comes from a model of character sequences with modified Kneser-Ney smoothing. Spark counts every
sequence of four characters in all texts, each character as it is. The model grows with the different sequences, of
which more text brings ever fewer, and not with the text. It is held as sorted arrays of sequences, each packed into
64 bits, with their log probabilities. Texts of symbols, shouting or repetition lie far from what is
usual in their language, on either side; the bands are read off the distribution of all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_batches, stored

#: Signs in a sequence, and bits of a sign.
ORDER, BITS = 4, 16

#: Least words of a text, and the largest share of its words in repeated windows, in percent.
LEAST_WORDS, MOST_REPEATED = 50, 50
WINDOW_WORDS = 3
SYMBOLS = "#*$%&|<>"
GAPS = " \t\n\v\f\r"

#: A band reaches this many times the distance from the median to the quartile on its side, and this far at least below
#: and above the median (in the natural logarithm of the perplexity of a character).
BAND_QUARTILES, LEAST_BELOW, LEAST_ABOVE = 8.0, 0.25, 0.12

#: The means of short texts vary more: a band widens by this over the root of a text's characters.
SHORT_TEXT_REACH = 1.0

#: Which ASCII characters are neither letters nor digits; the last place stands for all other characters.
_SYMBOLS = np.array([not chr(c).isalnum() for c in range(128)] + [False])


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The sequence that ends at each sign of the texts, and how many signs each text has.

    Signs are the characters themselves in UTF-16, where those beyond 65,535 are two signs. A text begins after
    ``ORDER - 1`` zeros. A gap or ASCII symbol repeated at once counts as one sign, since the later ones of such a run
    are easy to foresee and would hide how unusual the first is.
    """
    lead = ORDER - 1
    units = [np.frombuffer(("\0" * lead + (t or "")).encode("utf-16-le", "surrogatepass"), np.uint16) for t in texts]
    ends = np.cumsum([len(u) for u in units], dtype=np.int64)
    signs = np.concatenate([np.zeros(0, np.uint16), *units])
    begins = np.zeros(len(signs), bool)
    begins[(np.concatenate([[0], ends[:-1]]).astype(np.int64)[:, None] + np.arange(lead)).ravel()] = True
    kept = begins | ~_SYMBOLS[np.minimum(signs, 128)]
    kept[1:] |= signs[1:] != signs[:-1]
    sizes = np.diff(np.concatenate([[0], (kept & ~begins).cumsum()])[np.concatenate([[0], ends])])
    signs, begins = signs[kept].astype(np.int64), begins[kept]
    grams = signs.copy()
    for back in range(1, ORDER):
        grams[back:] |= signs[:-back] << BITS * back
    return grams[~begins], sizes


def count_sequences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``gram`` and ``n``: how often each sequence of characters occurs in all texts."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new, n = np.unique(sequences(batch.column(0).to_pylist())[0], return_counts=True)
            grams, at = np.unique(np.concatenate([grams, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(grams))
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts.astype(np.int64))], ["gram", "n"])

    return docs.select(text_col).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


class Model:
    """Log probabilities of signs after the ones before them, by modified Kneser-Ney smoothing.

    ``levels`` has, for each length of sequence, the sorted sequences with their log probabilities, and the sorted
    contexts with the log of the share that they leave to shorter sequences.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        found = []
        for length in range(ORDER, 0, -1):
            found.append((grams, counts))
            # A shorter sequence counts the different signs before it, not its occurrences.
            grams, counts = np.unique(grams & _mask(length - 1), return_counts=True)
        self.levels: list[tuple[np.ndarray, ...]] = []
        for grams, counts in reversed(found):
            self.levels.append(self._level(grams, counts))

    def _level(self, grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        seen = [int((counts == n).sum()) for n in (1, 2, 3, 4)]
        share = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] else 0.5
        discounts = [0.0] + [min(max(n - (n + 1) * share * seen[n] / max(seen[n - 1], 1), 0.01), n - 0.01) for n in (1, 2, 3)]
        taken = np.array(discounts)[np.minimum(counts, 3)]
        contexts, at = np.unique(grams >> BITS, return_inverse=True)
        totals = np.bincount(at, counts)
        left = np.bincount(at, taken) / totals
        shorter = self.log_probabilities(grams & _mask(len(self.levels)), len(self.levels))
        chances = (counts - taken) / totals[at] + left[at] * np.exp(shorter)
        return grams, np.log(chances), contexts, np.log(left)

    def log_probabilities(self, grams: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Log probability of the last sign of each sequence of ``length`` signs."""
        if not length:
            return np.full(len(grams), -BITS * np.log(2))
        keys, logs, contexts, left = self.levels[length - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        found = logs[at]
        missing = np.flatnonzero(keys[at] != grams)
        if len(missing):
            rest = grams[missing]
            at = np.minimum(np.searchsorted(contexts, rest >> BITS), len(contexts) - 1)
            found[missing] = np.where(contexts[at] == rest >> BITS, left[at], 0.0) \
                + self.log_probabilities(rest & _mask(length - 1), length - 1)
        return found


def _mask(length: int) -> int:
    return (1 << BITS * length) - 1


def fit_model(docs: DataFrame, text_col: str = "text") -> Model | None:
    """The model of all texts, or None if there are no characters. One count for each different sequence comes to the driver."""
    counts = count_sequences(docs, text_col).toArrow()
    return Model(counts["gram"].to_numpy(), counts["n"].to_numpy()) if counts.num_rows else None


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows of a text.

    Words are runs of anything but ASCII white space. A line counts as repeated if it has a word and equals an
    earlier line. A word is in a repeated window if any window of ``WINDOW_WORDS`` words over it occurs twice.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(GAPS)]
    repeated = 0
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = np.zeros(len(words), bool)
        places = np.flatnonzero([times[w] > 1 for w in windows])
        for i in range(WINDOW_WORDS):
            covered[places + i] = True
        repeated = int(covered.sum())
    return (len(words), len(text) - sum(map(text.count, GAPS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated)


COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, model: Model | None, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The statistics of every text, and ``log_perplexity``: the mean negative log probability of its characters."""
    small_batches(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            grams, sizes = sequences(texts)
            ends = sizes.cumsum()
            sums = np.concatenate([[0.0], shipped.value.log_probabilities(grams).cumsum()]) if len(grams) else np.zeros(1)
            means = (sums[ends - sizes] - sums[ends]) / np.maximum(sizes, 1)
            found = np.array([statistics(t) for t in texts], np.int64).reshape(-1, len(COLUMNS))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(c) for c in found.T), pa.array(means, mask=sizes == 0)],
                                             ["id", "lang", *COLUMNS, "log_perplexity"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    kinds = ", ".join(f"{c} long" for c in COLUMNS)
    return source.mapInArrow(run, f"id long, lang string, {kinds}, log_perplexity double").withColumnRenamed("id", id_col)


def base_failed() -> Column:
    """Whether a measured text is too short or repeats itself too much."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def bands(measured: DataFrame) -> DataFrame:
    """``band_lang``, ``low`` and ``high``: the usual range of log perplexity in each language.

    Only texts that pass the base rules count, and texts of equal perplexity count once, so that a group of copies
    doesn't set the range.
    """
    passed = measured.where(~base_failed()).select("lang", F.round("log_perplexity", 6).alias("x")).distinct()
    quartiles = passed.groupBy("lang").agg(F.percentile_approx("x", [0.25, 0.5, 0.75], 10_000).alias("q"))
    low, middle, high = (F.col("q")[i] for i in range(3))
    return quartiles.select(
        F.col("lang").alias("band_lang"),
        (middle - F.greatest((middle - low) * BAND_QUARTILES, F.lit(LEAST_BELOW))).alias("low"),
        (middle + F.greatest((high - middle) * BAND_QUARTILES, F.lit(LEAST_ABOVE))).alias("high"))


def judge(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``id_col``, the statistics, ``log_perplexity``, ``base_failed`` and ``kept`` of every row of ``docs``.

    A text is kept if it passes the base rules and its perplexity lies in the band of its language; rows without a
    language have a band of their own. NULL texts are empty: they have no perplexity and fail for want of words.
    Repeated rows come back as often as they are there; no rows give no rows.
    """
    measured = stored(measure(docs, fit_model(docs, text_col), id_col, lang_col, text_col), "text-statistics")
    usual = bands(measured)
    more = SHORT_TEXT_REACH / F.sqrt(F.greatest("word_chars", F.lit(1)))
    return measured.join(usual, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        id_col, *COLUMNS, "log_perplexity", base_failed().alias("base_failed"),
        (~base_failed() & F.coalesce(F.col("log_perplexity").between(F.col("low") - more, F.col("high") + more), F.lit(False))).alias("kept"))
