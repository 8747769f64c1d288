"""Token ids in compact files that can be searched without unpacking.

A shard holds the ids of consecutive documents as a wavelet matrix: one bit
plane for each binary digit of an id, each plane in the order left by the
digits above it. With running counts of set bits, the planes answer what
id stands at a position, how often an id occurs before a position, and
where its n-th occurrence is. The ids themselves are not stored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_rows, text_or_empty
from pluvio.llm.tokens import encode_rows, read_tokenizer, worker_encoder

SHARDS = ("shard bigint, n_tokens bigint, bits int, planes binary, ranks binary, "
          "doc_ids binary, doc_tokens binary")
#: Bits between two stored running counts.
BLOCK = 512


class WaveletMatrix:
    """A sequence of ids as bit planes with rank and select."""

    def __init__(self, length: int, bits: int, planes: bytes, ranks: bytes):
        self.length, self.bits = length, bits
        self._planes = np.frombuffer(planes, np.uint8).reshape(bits, -1)
        self._ranks = np.frombuffer(ranks, np.uint32).reshape(bits, -1)
        self._zeros = [length - int(r[-1]) for r in self._ranks]

    @staticmethod
    def build(ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        order = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, ranks = [], []
        for bit in range(bits - 1, -1, -1):
            ones = (order & order.dtype.type(1 << bit)) != 0
            packed = np.packbits(ones)
            planes.append(packed)
            ranks.append(_running_counts(packed))
            order = np.concatenate([np.compress(~ones, order), np.compress(ones, order)])
        return WaveletMatrix(len(ids), bits, np.concatenate(planes).tobytes(),
                             np.concatenate(ranks).tobytes())

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self._planes.tobytes(), self._ranks.tobytes()

    def _ones_before(self, plane: int, at: int) -> int:
        block = at // BLOCK
        start, bits = block * BLOCK // 8, self._planes[plane]
        whole = int(np.bitwise_count(bits[start:at // 8]).sum())
        rest = int(bits[at // 8]) >> (8 - at % 8) if at % 8 else 0
        return int(self._ranks[plane][block]) + whole + rest.bit_count()

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        value = 0
        for plane in range(self.bits):
            one = int(self._planes[plane][at // 8]) >> (7 - at % 8) & 1
            ones = self._ones_before(plane, at)
            at = self._zeros[plane] + ones if one else at - ones
            value = value << 1 | one
        return value

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs before position ``end``."""
        if value >> self.bits:
            return 0
        start, end = self._range(value, end)
        return end - start

    def _range(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        for plane in range(self.bits):
            a, b = self._ones_before(plane, start), self._ones_before(plane, end)
            if value >> (self.bits - 1 - plane) & 1:
                start, end = self._zeros[plane] + a, self._zeros[plane] + b
            else:
                start, end = start - a, end - b
        return start, end

    def select(self, value: int, n: int) -> int:
        """The position of the ``n``-th occurrence (from 0) of ``value``, or -1."""
        if value >> self.bits:
            return -1
        start, end = self._range(value, self.length)
        if n >= end - start:
            return -1
        at = start + n
        for plane in range(self.bits - 1, -1, -1):
            one = value >> (self.bits - 1 - plane) & 1
            at = self._find(plane, one, at - self._zeros[plane] if one else at)
        return at

    def _find(self, plane: int, one: int, n: int) -> int:
        """The position of the ``n``-th bit that equals ``one``."""
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            ones = self._ones_before(plane, middle)
            low, high = (middle, high) if (ones if one else middle - ones) <= n else (low, middle)
        return low

    def decode(self) -> np.ndarray:
        """The whole sequence, by undoing the planes from the last to the first."""
        order = np.zeros(self.length, np.uint16 if self.bits <= 16 else np.uint32)
        for plane in range(self.bits - 1, -1, -1):
            ones = np.unpackbits(self._planes[plane], count=self.length).view(bool)
            zeros, back = self._zeros[plane], np.empty_like(order)
            back[~ones] = order[:zeros]
            back[ones] = order[zeros:] | order.dtype.type(1 << (self.bits - 1 - plane))
            order = back
        return order


def _running_counts(packed: np.ndarray) -> np.ndarray:
    """Set bits before each block, and the total at the end."""
    counts = np.add.reduceat(np.bitwise_count(packed).astype(np.uint32),
                             np.arange(0, len(packed), BLOCK // 8)) if len(packed) else []
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                 shard_tokens: int = 1 << 20, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write the ids of all documents, in ascending order of document, to ``path``.

    Each document's ids are closed by ``end_id``. A shard closes at the first
    document that brings it to ``shard_tokens``, so only a single longer
    document makes a larger one. Shard numbers rise with the document ids.
    Null and empty texts are stored as ``end_id`` alone; documents without an id come first;
    repeated rows are stored each; an empty table gives no documents. Very long texts are stored
    whole. Other columns are ignored, whatever their names.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def build(rows: Iterator[tuple]) -> Iterable[tuple]:
        encoder = worker_encoder(tokenizer.value)
        shard = TaskContext.get().partitionId() << 32
        end = end_id.to_bytes(4, "little")
        held: list[tuple[int, bytes]] = []
        tokens = 0
        for doc_id, ids in encode_rows(encoder, rows):
            ids += end
            held.append((doc_id, ids))
            tokens += len(ids) // 4
            if tokens >= shard_tokens:
                yield _shard_row(shard, held)
                held, tokens, shard = [], 0, shard + 1
        if held:
            yield _shard_row(shard, held)

    ordered = (docs.select(F.col(id_col).cast("bigint").alias("id"),
                           text_or_empty(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    map_rows(ordered, {"id": F.col("id"), "text": F.col("text")}, SHARDS, build,
             rows_per_batch=8).write.parquet(path)


def _shard_row(shard: int, held: list[tuple[int, bytes]]) -> tuple:
    ids = np.frombuffer(b"".join(ids for _, ids in held), "<u4")
    matrix = WaveletMatrix.build(ids)
    missing = np.iinfo(np.int64).min  # stands for a null document id
    return (shard, len(ids), matrix.bits, *matrix.to_bytes(),
            np.array([missing if d is None else d for d, _ in held], "<i8").tobytes(),
            np.array([len(ids) // 4 for _, ids in held], "<i8").tobytes())


def read_tokens(spark: SparkSession, path: str, offsets_path: str) -> DataFrame:
    """Read the files of :func:`write_tokens` back, one row per document.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers). The ids
    before each shard are summed from the shard sizes alone and
    written to ``offsets_path``, so that Spark knows how small they are.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    (shards.select("shard", "n_tokens")
     .withColumn("before", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens"))
     .select("shard", "before").write.parquet(offsets_path))
    offsets = spark.read.schema("shard bigint, before bigint").parquet(offsets_path)

    def unpack(rows: Iterator[tuple]) -> Iterable[tuple]:
        for before, length, bits, planes, ranks, doc_ids, doc_tokens in rows:
            ids = WaveletMatrix(length, bits, planes, ranks).decode().astype("<u4")
            at = 0
            for doc_id, n in zip(np.frombuffer(doc_ids, "<i8").tolist(),
                                 np.frombuffer(doc_tokens, "<i8").tolist()):
                yield (None if doc_id == np.iinfo(np.int64).min else doc_id, before + at, n,
                       zlib.crc32(ids[at:at + n]))
                at += n

    names = ("before", "n_tokens", "bits", "planes", "ranks", "doc_ids", "doc_tokens")
    return map_rows(shards.join(offsets, "shard"), {n: F.col(n) for n in names},
                    "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint", unpack)
