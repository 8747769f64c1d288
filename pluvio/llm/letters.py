"""Texts as arrays of letters, so that numpy can work on many at once."""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = 32


@cache
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else SPACE
                        for c in map(chr, range(0x110000))), np.uint32, 0x110000)


def fold(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, each closed by four spaces, and where each starts."""
    points = np.frombuffer("".join([t + "    " for t in texts]).encode("utf-32-le", "replace"), "<u4")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 4
    return _folded()[points], np.concatenate([[0], np.cumsum(lengths)[:-1]])


def held_out(doc_id: Column) -> Column:
    """The fifth of documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def label_counts(rows: DataFrame, label: str) -> dict:
    """How many rows each label has."""
    return {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}


def sampled(rows: DataFrame, key: Column, label: str, per_label: int, counts: dict | None = None) -> DataFrame:
    """About ``per_label`` rows of each label, chosen evenly by a hash of the key.

    Only labels are counted first; the counts are as few as the labels. With ``counts``
    (from :func:`label_counts`) only its labels are sampled.
    """
    if counts is None:
        counts = label_counts(rows, label)
    share = F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1_000_000)) / 1_000_000
    # One list for all rare labels keeps the condition flat, however many there are.
    chosen = F.col(label).isin([value for value, count in counts.items() if count <= per_label])
    for value, count in sorted(counts.items()):
        if count > per_label:
            chosen = chosen | ((F.col(label) == F.lit(value)) & (share < per_label / count))
    return rows.where(chosen)
