"""Remove exact copies by looking texts up in an index of those already known.

The index is a minimal perfect hash: it gives each known SHA-256 digest a slot of its
own, without gaps. A slot holds the whole digest, the document that stays for it
and how many documents share it. The hash sends unknown digests to some slot as well,
so a lookup counts only if all bytes of the digest agree. Texts that the index doesn't know
are grouped among themselves.

The index is cut into shards by digest. Digests are counted once each, so shards are even
however often a text is repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import stored, text_or_empty
from pluvio.llm.shingles import mix

#: A digest, the document that stays (its id, and its row should ids repeat), and its copies.
GROUPS = "digest binary, keep_id bigint, keep_row bigint, group_size bigint"
INDEX = "shard bigint, levels array<binary>, digests binary, keep_ids array<bigint>, " \
        "keep_rows array<bigint>, group_sizes array<bigint>"


class PerfectHash:
    """Numbers n different digests from 0 to n - 1.

    Digests are thrown into a bitmap of twice their number. Those alone in their place
    are settled; the others go on to the next, smaller bitmap. A digest's number is the count
    of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._before, total = [], 0
        for bits in levels:
            counts = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self._before.append(np.concatenate([[0], counts]) + total)
            total += int(counts[-1])

    @staticmethod
    def build(digests: np.ndarray) -> PerfectHash:
        """``digests``: different rows of four 64-bit words."""
        levels = []
        while len(digests):
            size = 2 * len(digests) + 7 & ~7
            place = _places(digests, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            digests = digests[~alone[place]]
        return PerfectHash(levels)

    def numbers(self, digests: np.ndarray) -> np.ndarray:
        """Each digest's number. An unknown digest gets any number, or -1."""
        found = np.full(len(digests), -1, np.int64)
        left = np.arange(len(digests))
        for level, (bits, before) in enumerate(zip(self.levels, self._before)):
            place = _places(digests[left], level, 8 * len(bits))
            byte, bit = bits[place >> 3], (place & 7).astype(np.uint8)
            hit = byte >> bit & 1 == 1
            below = np.bitwise_count(byte & ((1 << bit.astype(np.uint16)) - 1).astype(np.uint8))
            found[left[hit]] = (before[place >> 3] + below)[hit]
            left = left[~hit]
        return found


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = mix(digests[:, 0] ^ mix(digests[:, 1] + np.uint64(level)))
    return (mixed % np.uint64(size)).astype(np.int64)


def _words(digests: pa.ChunkedArray | bytes) -> np.ndarray:
    data = digests if isinstance(digests, bytes) else b"".join(digests.to_pylist())
    return np.frombuffer(data, np.uint64).reshape(-1, 4)


def sign(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, row number and SHA-256 digest of each text; null counts as empty."""
    return stored(docs.select(F.col(id_col).cast("bigint").alias("id"),
                              F.monotonically_increasing_id().alias("row"),
                              F.unhex(F.sha2(text_or_empty(text_col), 256)).alias("digest")), "digests")


def group_digests(signed: DataFrame) -> DataFrame:
    """One row per digest; copies are counted before they are shuffled."""
    last = F.max(F.struct("id", "row"))
    return (signed.groupBy("digest").agg(last.alias("last"), F.count("*").alias("group_size"))
            .select("digest", F.col("last.id").alias("keep_id"), F.col("last.row").alias("keep_row"),
                    "group_size"))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """Index the digests of ``groups`` (from :func:`group_digests`), one row per shard."""
    def build(key: tuple, group: pa.Table) -> pa.Table:
        digests = _words(group["digest"])
        found = PerfectHash.build(digests)
        order = np.argsort(found.numbers(digests))
        return pa.table({
            "shard": [key[0].as_py()], "levels": [[bits.tobytes() for bits in found.levels]],
            "digests": [digests[order].tobytes()],
            **{f"{c}s": pa.array([group[c].take(pa.array(order)).to_pylist()], pa.list_(pa.int64()))
               for c in ("keep_id", "keep_row", "group_size")}})

    return stored(_sharded(groups, shards).groupBy("shard").applyInArrow(build, INDEX), "index")


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def look_up(groups: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Join newly arrived ``groups`` to the index.

    Returns all groups, those of the index and the new ones. Where a digest is known,
    the sizes are added, and of both documents the one with the larger id stays.
    """
    columns = ["keep_id", "keep_row", "group_size"]

    def merge(arrived: pa.Table, known: pa.Table) -> pa.Table:
        if not known.num_rows:
            return arrived.select(["digest", *columns])
        shard = {c: known[c][0] for c in known.column_names}
        slots = _words(shard["digests"].as_py())
        old = pa.table({"digest": pa.array([row.tobytes() for row in slots], pa.binary()),
                        **{c: shard[f"{c}s"].values for c in columns}})
        if not arrived.num_rows:
            return old
        digests = _words(arrived["digest"])
        levels = [np.frombuffer(bits, np.uint8) for bits in shard["levels"].as_py()]
        slot = PerfectHash(levels).numbers(digests)
        member = (slot >= 0) & (slots[slot] == digests).all(axis=1)
        merged = {c: old[c].to_pylist() for c in columns}
        again = arrived.filter(pa.array(member))
        for at, *new in zip(slot[member].tolist(), *(again[c].to_pylist() for c in columns)):
            merged["group_size"][at] += new[2]
            if _rank(*new[:2]) > _rank(merged["keep_id"][at], merged["keep_row"][at]):
                merged["keep_id"][at], merged["keep_row"][at] = new[:2]
        kept = pa.table({"digest": old["digest"], **{c: pa.array(merged[c], pa.int64()) for c in columns}})
        return pa.concat_tables([kept, arrived.filter(pa.array(~member)).select(kept.column_names)])

    return (_sharded(groups, shards).groupBy("shard").cogroup(index.groupBy("shard"))
            .applyInArrow(merge, GROUPS))


def _rank(keep_id: int | None, row: int) -> tuple:
    return keep_id is not None, keep_id or 0, row


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keys_per_shard: int = 100_000) -> DataFrame:
    """Tell for each document which one of all equal texts stays: that with the largest id.

    The upper half of the ids is indexed first, since its documents stay; the lower half
    is then looked up. Returns one row per document: doc_id, keep_id, group_size, kept and
    text_sha256. Null and empty texts are equal. Of rows that repeat an id and a
    text, one is kept. A null id counts as the smallest. Texts may have any length, other columns
    are not read, and an empty table gives no rows.
    """
    signed = sign(docs, id_col, text_col)
    rows = signed.count()
    middle = (signed.where("id IS NOT NULL").approxQuantile("id", [0.5], 0.01) or [0.0])[0]
    known = F.coalesce(F.col("id") >= int(middle), F.lit(False))
    shards = max(1, -(-rows // keys_per_shard))
    index = build_index(group_digests(signed.where(known)), shards)
    groups = look_up(group_digests(signed.where(~known)), index, shards)
    copied = stored(groups.where("group_size > 1"), "copied")

    # Fewer than 1,000 texts can each have over a thousandth of all rows. These go to every task,
    # so that no task has to take all copies of one text.
    large = F.broadcast(copied.where(F.col("group_size") > rows / 1000))
    small = copied.where(F.col("group_size") <= rows / 1000)
    told = signed.join(large, "digest").unionByName(
        signed.join(large, "digest", "left_anti").join(small, "digest", "left"), allowMissingColumns=True)
    alone = F.col("group_size").isNull()
    return told.select(
        F.col("id").alias("doc_id"), F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
