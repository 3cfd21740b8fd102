"""Token ids in wavelet matrices.

A shard holds the ids of consecutive documents as bit-planes, highest bit first. Below each plane the ids
are parted stably by its bit, zeros first. With running counts of ones every plane answers how many ones
come before a place, so single ids, counts of an id and its occurrences can be read without unpacking
the shard. Shards are rows of a Parquet table in ascending order of document ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.tables import small_batches
from ledgerline.session import run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Id put after each document.
END_ID = 2

#: Ids in a shard, but for a last document that goes beyond it.
SHARD_IDS = 250_000

#: Encoded words that a Python worker keeps for later batches.
CACHED_WORDS = 1_000_000

#: Words that are encoded as lines of one text.
LINES = 50

#: Bytes of a plane between two running counts.
COUNT_BYTES = 64


class WaveletMatrix:
    """Ids as bit-planes with running counts of ones."""

    def __init__(self, size: int, planes: np.ndarray) -> None:
        self.size, self.planes = size, planes  # planes: (bits, bytes), lowest bit of a byte first
        ones = np.bitwise_count(planes).astype(np.int64)
        starts = np.arange(0, planes.shape[1], COUNT_BYTES)
        counts = np.add.reduceat(ones, starts, axis=1) if planes.size else np.zeros((len(planes), 0), np.int64)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), counts.cumsum(axis=1)], axis=1)
        self.zeros = size - self.before[:, -1]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build from an array of ids."""
        bits = max(int(ids.max()).bit_length(), 1) if len(ids) else 1
        rest = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = np.zeros((bits, -(-len(ids) // 8)), np.uint8)
        for level in range(bits):
            ones = (rest & rest.dtype.type(1 << (bits - 1 - level))).astype(bool)
            planes[level] = np.packbits(ones, bitorder="little")
            if level < bits - 1:
                rest = np.concatenate([rest.compress(~ones), rest.compress(ones)])
        return cls(len(ids), planes)

    def rank(self, level: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        block, byte = place // (8 * COUNT_BYTES), place // 8
        plane = self.planes[level]
        count = int(self.before[level, block]) + int(np.bitwise_count(plane[block * COUNT_BYTES:byte]).sum())
        return count + (int(plane[byte]) & ((1 << place % 8) - 1)).bit_count() if place % 8 else count

    def __getitem__(self, place: int) -> int:
        """The id at ``place``."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, place // 8]) >> place % 8 & 1
            ones = self.rank(level, place)
            place = int(self.zeros[level]) + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` between two places lie below the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self.rank(level, start), self.rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = (int(self.zeros[level]) + n for n in ones)
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``value`` from ``start`` up to ``end``."""
        low, high = self._range(value, start, self.size if end is None else end)
        return high - low

    def select(self, level: int, bit: int, number: int) -> int:
        """Place of the ``number``-th (from 0) one or zero of a plane."""
        ends = self.before[level, 1:]
        if not bit:
            ends = np.minimum(np.arange(1, len(ends) + 1) * 8 * COUNT_BYTES, self.size) - ends
        block = int(np.searchsorted(ends, number, side="right"))
        number -= int(ends[block - 1]) if block else 0
        part = self.planes[level, block * COUNT_BYTES:(block + 1) * COUNT_BYTES]
        return block * 8 * COUNT_BYTES + int(np.flatnonzero(np.unpackbits(part, bitorder="little") == bit)[number])

    def places(self, value: int) -> Iterator[int]:
        """Places of ``value`` in ascending order."""
        for place in range(*self._range(value, 0, self.size)):
            for level in reversed(range(len(self.planes))):
                zeros = int(self.zeros[level])
                place = self.select(level, 1, place - zeros) if value >> (len(self.planes) - 1 - level) & 1 \
                    else self.select(level, 0, place)
            yield place

    def ids(self) -> np.ndarray:
        """All ids, by undoing the partings from the last plane to the first."""
        bits = len(self.planes)
        below = np.zeros(self.size, np.uint16 if bits <= 16 else np.uint32)
        for level in reversed(range(bits)):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            above = np.empty_like(below)
            above[np.flatnonzero(~ones)], above[np.flatnonzero(ones)] = below[:self.zeros[level]], below[self.zeros[level]:]
            below = above | ones.astype(below.dtype) << (bits - 1 - level)
        return below


#: Kinds of bytes, by which texts are cut into words.
LETTER, DIGIT, SIGN, QUOTE, SPACE, BREAK, LONG, CONTROL = range(8)


def _kinds() -> np.ndarray:
    kinds = np.full(256, CONTROL, np.uint8)
    for octet in range(33, 127):
        kinds[octet] = LETTER if chr(octet).isalpha() else DIGIT if chr(octet).isdigit() else SIGN
    kinds[ord("'")], kinds[ord(" ")], kinds[9:14], kinds[128:] = QUOTE, SPACE, BREAK, LONG
    return kinds


def _parting() -> np.ndarray:
    """Whether two kinds of bytes always part, at 8 times the first kind and the second."""
    parts = np.zeros((8, 8), bool)
    parts[[LETTER, DIGIT, SIGN, QUOTE], SPACE] = parts[[LETTER, DIGIT, SIGN, QUOTE], BREAK] = True
    parts[LETTER, [DIGIT, SIGN, QUOTE]] = parts[DIGIT, [LETTER, SIGN, QUOTE]] = parts[SIGN, [LETTER, DIGIT]] = True
    return parts.ravel()


KINDS, PARTING = _kinds(), _parting()


def cuts(octets: np.ndarray) -> np.ndarray:
    """Whether a text in UTF-8 can be cut before each of its bytes without a change of its tokens.

    It can where the tokenizer's own rule always cuts: between a word and white space, between letters, digits and signs,
    and after a single line break. A few places beside letters of other scripts are left out, as a byte does not tell them.
    """
    found = np.zeros(len(octets), bool)
    kinds = KINDS[octets]
    found[1:] = PARTING[kinds[:-1] << 3 | kinds[1:]]
    # A long character before white space may be white space itself, and only letters part from a sign.
    after = np.flatnonzero((kinds[1:-1] == LONG) & (kinds[2:] != LONG)) + 2
    lead, last, kind = octets[after - 2], octets[after - 1], kinds[after]
    blank = (lead == 0xC2) | (lead == 0x80) | (lead == 0x81) | (lead == 0x9A)
    letter = (lead >= 0xC4) & (lead <= 0xC9) | (lead == 0xD0) | (lead == 0xD1) | (lead == 0xC3) & (last != 0x97) & (last != 0xB7)
    found[after] = np.where((kind == SPACE) | (kind == BREAK), ~blank, letter & ((kind == SIGN) | (kind == QUOTE)))
    # A line break between two words is a token of its own.
    after = np.flatnonzero(kinds[1:-1] == BREAK) + 2
    found[after] |= (kinds[after - 2] <= QUOTE) & (kinds[after] <= QUOTE)
    return found


class Encoder:
    """Byte-level BPE with the tokenizers library, each distinct word encoded once."""

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Words met lately, and those met before them.
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        parting = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.parting = parting[0] if len(parting) == 1 else None

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        return (np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of parts of texts.

        Words are encoded many at a time, as lines of one text, since a line break is a token of its own between them.
        Parts that begin with more white space than one space, or hold line breaks or special tokens, are encoded alone.
        """
        if self.parting is None:
            return dict(zip(words, self._encode(words)))
        alone = [w for w in words if not w.strip() or w[0] != " " and w[0].isspace() or w[:1] == " " and w[1].isspace()
                 or "\n" in w or any(s in w for s in self.special)]
        found = dict(zip(alone, self._encode(alone)))
        lines = [w for w in words if w not in found]
        for start in range(0, len(lines), LINES):
            part = lines[start:start + LINES]
            ids = np.array(self.tokenizer.encode_batch_fast(["\n".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = [*np.flatnonzero(ids == self.parting).tolist(), len(ids)]
            octets, begin = ids.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                found[word] = octets[4 * begin:4 * end]
                begin = end + 1
        return found

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, from memory where they were met before."""
        known, older = self._words, self._older
        found = list(map(known.get, words))
        missing = [n for n, ids in enumerate(found) if ids is None]
        fresh = self._encode_words([words[n] for n in missing if words[n] not in older])
        for n in missing:
            word = words[n]
            known[word] = found[n] = fresh[word] if word in fresh else older[word]
        if len(known) > CACHED_WORDS // 2:
            self._words, self._older = {}, known
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and where each begins, with the end of the last.

        Texts are cut into words where the tokenizer cuts them too; those with special tokens are not cut.
        """
        texts = texts.cast(pa.large_string())
        starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        if not len(texts) or starts[0] == starts[-1]:
            return np.zeros(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
        cut = cuts(np.frombuffer(data, np.uint8)[starts[0]:starts[-1]])
        for special in self.special:
            for n in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
                cut[starts[n] - starts[0]:starts[n + 1] - starts[0]] = False
        cut[starts[:-1][starts[:-1] < starts[-1]] - starts[0]] = True
        places = np.append(np.flatnonzero(cut) + starts[0], starts[-1])
        words = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places), data]).dictionary_encode()
        ids = pa.array(self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1] // 4
        return np.frombuffer(ids.buffers()[2], "<u4"), ends[np.searchsorted(places, starts)]


@lru_cache(maxsize=2)
def encoder(model: str) -> Encoder:
    """The encoder of a serialized tokenizer, kept by the process."""
    return Encoder(model)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``TOKENIZER_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


SHARDS = "part int, shard int, doc_ids array<long>, sizes array<long>, n_ids long, bits int, planes binary"


def write_tokens(docs: DataFrame, path: str, model: str, end_id: int = END_ID, shard_ids: int = SHARD_IDS,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every row of ``docs`` and write the ids as shards below ``path``.

    Documents follow each other by ascending id, NULL first, and rows with the same id by text. Each is
    followed by ``end_id``; a NULL text is empty.
    """
    small_batches(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, held, doc_ids, sizes, total = TaskContext.get().partitionId(), 0, [], [], [], 0
        end = np.array([end_id], "<u4")

        def packed() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(held))
            row = (part, shard, doc_ids, sizes, matrix.size, len(matrix.planes), matrix.planes.tobytes())
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, (
                pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary()))],
                ["part", "shard", "doc_ids", "sizes", "n_ids", "bits", "planes"])

        for batch in batches:
            ids, starts = encoder(shipped.value).encode(batch.column(1))
            starts = starts.tolist()
            for doc_id, first, last in zip(batch.column(0).to_pylist(), starts, starts[1:]):
                held += (ids[first:last], end)
                doc_ids.append(doc_id)
                sizes.append(last - first + 1)
                total += sizes[-1]
                if total >= shard_ids:
                    yield packed()
                    shard, held, doc_ids, sizes, total = shard + 1, [], [], [], 0
        if sizes:
            yield packed()

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, SHARDS) \
        .write.option("compression", "zstd").parquet(path)


def read_shard(n_ids: int, bits: int, planes: bytes) -> WaveletMatrix:
    """The wavelet matrix of a shard's row."""
    return WaveletMatrix(n_ids, np.frombuffer(planes, np.uint8).reshape(bits, -1))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the shards below ``path``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit integers, end id included.
    """
    shards = spark.read.schema(SHARDS).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, shard, doc_ids, sizes, n_ids, bits, planes = (c[row] for c in batch.columns)
                octets = memoryview(read_shard(n_ids.as_py(), bits.as_py(), planes.as_py()).ids().astype("<u4").tobytes())
                sizes = np.array(sizes.values)
                ends = sizes.cumsum()
                sums = [zlib.crc32(octets[4 * (end - size):4 * end]) for end, size in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part, len(sizes)), pa.repeat(shard, len(sizes)), doc_ids.values, pa.array(ends - sizes),
                     pa.array(sizes), pa.array(sums, pa.int64())],
                    ["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"])

    docs = shards.mapInArrow(run, "part int, shard int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    def before(window) -> Column:
        return F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    sizes = shards.select("part", "shard", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("base"))
    inside = sizes.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("offset"))
    bases = inside.join(parts, "part").select("part", "shard", (F.col("base") + F.col("offset")).alias("base"))
    return docs.join(bases, ["part", "shard"]).select("doc_id", (F.col("base") + F.col("inside")).alias("start"),
                                                      "n_tokens", "ids_crc32")


def encode_and_index(docs: DataFrame, model: str, path: str | None = None) -> DataFrame:
    """Write the ids of ``docs`` below ``path`` (by default a new shared folder) and index them from there."""
    path = path or f"{run_dir(docs.sparkSession, 'token-ids')}/shards"
    write_tokens(docs, path, model)
    return token_index(docs.sparkSession, path)
