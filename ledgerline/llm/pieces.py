"""Encoding with SentencePiece vocabularies, and decoding.

Texts are cut into marked words (a word with the spaces before it, written as ``▁``). The distinct words
of a batch are sorted, which puts them in the order of a depth-first walk of their trie: a word shares a
prefix with the one before it, and the forward states of that prefix are kept. A forward state is the
best way to cut the prefix into pieces: its score, its last piece and where that piece begins.

For a unigram vocabulary the best way has the highest summed score. A BPE vocabulary has just one way:
the one that its merges, applied by rank, arrive at. It is the only way in which no two neighbouring
pieces would have been merged otherwise, so the walk only steps between pieces that can be neighbours.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_batches

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"

#: Encoded words a Python worker keeps for later batches.
CACHED_WORDS = 1_000_000

_NEVER = 1 << 60


class Vocabulary:
    """Pieces with scores; ``merges`` tells a BPE vocabulary from a unigram one.

    ``byte_ids`` are the ids of the 256 bytes that spell characters without a piece, or None; then such
    a character becomes ``unknown``.
    """

    def __init__(self, pieces: Iterable[tuple[int, str, float]], merges: bool, unknown: int = 0,
                 byte_ids: list[int] | None = None) -> None:
        self.merges, self.unknown, self.byte_ids = merges, unknown, byte_ids
        pieces = list(pieces)
        self.ids = {piece: i for i, piece, _ in pieces}
        self.scores = {i: score for i, _, score in pieces}
        self.longest = max((len(piece) for _, piece, _ in pieces), default=1)
        self.octets = {i: piece.replace(SPACE, " ").encode() for i, piece, _ in pieces}
        if byte_ids:
            self.octets.update((i, bytes([b])) for b, i in enumerate(byte_ids))
        self._neighbours: dict[int, bool] = {}
        if merges:
            self._learn_splits(pieces)
        apart = "".join(re.escape(c) for c in "\n\t\r" if c not in self.ids)
        self._words = re.compile(f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" + (f"|[{apart}]" if apart else ""))
        self._cache: dict[str, bytes] = {}

    def _learn_splits(self, pieces: list[tuple[int, str, float]]) -> None:
        """For each piece, the pieces at its two edges while it was merged together.

        Each edge lists (piece, rank of the merge that took it in), from the whole piece inwards. Pieces
        that no merge arrives at are dropped: encoding never gives them.
        """
        self._rank = {i: -score for i, _, score in pieces}
        self._first: dict[int, list[tuple[str, float]]] = {}
        self._last: dict[int, list[tuple[str, float]]] = {}
        for i, piece, _ in sorted(pieces, key=lambda p: (len(p[1]), -p[2])):
            self._first[i] = self._last[i] = [(piece, _NEVER)]
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is None or right is None or not self._merge_first(left, right, self._rank[i]):
                    continue
                taken = self._rank[i]
                self._first[i] = [(piece, _NEVER), (piece[:cut], taken), *self._first[left][1:]]
                self._last[i] = [(piece, _NEVER), (piece[cut:], taken), *self._last[right][1:]]
                break
            else:
                if len(piece) > 1:
                    del self.ids[piece]

    def _merge_first(self, left: int, right: int, limit: float = _NEVER) -> bool:
        """Whether both pieces come about whole, next to each other, before a merge of rank ``limit``.

        They do unless an earlier merge joins their edges. Of equal merges the left one goes first.
        """
        for a, a_taken in self._last[left]:
            for b, b_taken in self._first[right]:
                joined = self.ids.get(a + b)
                if joined is not None:
                    rank = self._rank[joined]
                    if rank < a_taken and rank <= b_taken and rank < limit:
                        return False
        return True

    def can_follow(self, left: int, right: int) -> bool:
        """Whether encoding can give the two pieces next to each other."""
        key = left << 32 | right
        known = self._neighbours.get(key)
        if known is None:
            known = self._neighbours[key] = not self.merges or self._merge_first(left, right)
        return known

    def encode_sorted(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word and its piece ids; ``words`` are distinct and sorted."""
        ids, scores, merges, neighbours, longest = self.ids, self.scores, self.merges, self._neighbours, self.longest
        # Score of a character without a piece: worse than any piece.
        without = min(scores.values(), default=0.0) - 10
        before = ""
        # Forward states by position: summed score, last piece (-1: none), and where that begins.
        totals, lasts, begins = [0.0], [-1], [0]
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del totals[shared + 1:], lasts[shared + 1:], begins[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                total, last, begin = totals[end - 1] + without, -1, end - 1
                for start in range(end - 1, max(-1, end - 1 - longest), -1):
                    piece = ids.get(word[start:end])
                    if piece is None:
                        continue
                    if merges:
                        left = lasts[start]
                        if left >= 0:
                            fits = neighbours.get(left << 32 | piece)
                            if not (self.can_follow(left, piece) if fits is None else fits):
                                continue
                        last, begin = piece, start
                        break
                    if last < 0 or totals[start] + scores[piece] > total:
                        total, last, begin = totals[start] + scores[piece], piece, start
                totals.append(total)
                lasts.append(last)
                begins.append(begin)
            before = word
            yield word, self._trace(word, lasts, begins)

    def _trace(self, word: str, lasts: list[int], begins: list[int]) -> list[int]:
        """The pieces on the way to the word's last forward state."""
        found: list[int] = []
        end = len(word)
        while end:
            if lasts[end] >= 0:
                found.append(lasts[end])
            elif self.byte_ids:
                found += [self.byte_ids[b] for b in reversed(word[end - 1].encode())]
            elif not (found and found[-1] == self.unknown):
                found.append(self.unknown)
            end = begins[end]
        found.reverse()
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; NULL and empty texts have none."""
        cut = [self._words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        distinct = set(chain.from_iterable(cut))
        missing = distinct - self._cache.keys()
        if len(self._cache) + len(missing) > CACHED_WORDS:
            self._cache.clear()
            self._neighbours.clear()
            missing = distinct
        self._cache.update((word, array("i", ids).tobytes()) for word, ids in self.encode_sorted(sorted(missing)))
        known = self._cache.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), np.int32) for words in cut]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, without the space that encoding puts first."""
        octets = self.octets
        text = b"".join([octets.get(i, b"") for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def vocabulary(model: bytes, merges: bool = True) -> Vocabulary:
    """The vocabulary of a serialized SentencePiece model, kept by the process."""
    model = sentencepiece.SentencePieceProcessor(model_proto=model)
    ordinary = [(i, model.id_to_piece(i), model.get_score(i)) for i in range(len(model))
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    octets = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return Vocabulary(ordinary, merges, model.unk_id(), octets if model.is_byte(octets[0]) else None)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default ``MODEL_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, merges: bool = True, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``lossless`` of every row of ``docs``.

    ``lossless`` tells whether decoding the ids gives the text back. NULL counts as an empty text, which
    has no ids. The driver reads the model and sends it along, so executors need no file.
    """
    small_batches(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(shipped.value, merges)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = pieces.encode(texts)
            sizes = np.array([len(ids) for ids in found], np.int64)
            same = [pieces.decode(ids.tolist()) == (text or "") for ids, text in zip(found, texts)]
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                           pa.array(np.concatenate([np.empty(0, np.int32), *found])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), ids, pa.array(same, pa.bool_())],
                                             ["doc_id", "n_tokens", "ids", "lossless"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, lossless boolean")


def decode_documents(encoded: DataFrame, model: bytes, merges: bool = True, ids_col: str = "ids",
                     text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its ids in ``text_col``; NULL ids give NULL."""
    shipped = encoded.sparkSession.sparkContext.broadcast(model)

    @F.udf("string", useArrow=True)
    def text(ids):
        return None if ids is None else vocabulary(shipped.value, merges).decode(int(i) for i in ids)

    return encoded.withColumn(text_col, text(F.col(ids_col)))
