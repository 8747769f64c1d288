"""Pack documents into fixed-length training sequences.

Each document's ids, closed by an end id, are first cut into full windows.
What remains of each document is placed by best-fit decreasing: the longest
remainders first, each into the open window whose free room fits it most
tightly. A segment tree over the free rooms finds that window in
logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_rows, text_or_empty
from pluvio.llm.tokens import encode_rows, read_tokenizer, worker_encoder

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PLACED = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class OpenWindows:
    """Windows with free room, found by the tightest fit.

    A segment tree whose leaves are the possible free rooms 0..capacity; a
    node is set when any window below it is open.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = bytearray(2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self._windows[room].append(window)
        node = room + self._leaves
        while node and not self._any[node]:
            self._any[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the smallest room >= need."""
        node = need + self._leaves
        if not self._any[node]:
            # Climb until a right-hand neighbour holds an open window ...
            while node > 1 and (node & 1 or not self._any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            # ... and descend to its smallest room.
            while node < self._leaves:
                node = 2 * node + (not self._any[2 * node])
        room = node - self._leaves
        window = self._windows[room].pop()
        if not self._windows[room]:
            self._any[node] = 0
            node >>= 1
            while node and not (self._any[2 * node] or self._any[2 * node + 1]):
                self._any[node] = 0
                node >>= 1
        return room, window


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(window, offset) of each length, in the order given."""
    windows = OpenWindows(capacity)
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    opened = 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = windows.take(lengths[i])
        if found is None:
            room, window, opened = capacity, opened, opened + 1
        else:
            room, window = found
        placed[i] = (window, capacity - room)
        if room > lengths[i]:
            windows.add(room - lengths[i], window)
    return placed


def document_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 2,
                    window: int = 4096, id_col: str = "doc_id", text_col: str = "text",
                    with_ids: bool = False) -> DataFrame:
    """Encode each text and cut it: full windows first, then one remainder.

    One row per piece. A null or empty text is a piece of the end id alone.
    ``with_ids`` adds the piece's ids as little-endian unsigned 32-bit bytes.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = end_id.to_bytes(4, "little")

    def cut(rows: Iterator[tuple]) -> Iterable[tuple]:
        encoder = worker_encoder(tokenizer.value)
        for doc_id, ids in encode_rows(encoder, rows):
            ids += end
            for at in range(0, len(ids), 4 * window):
                piece = ids[at:at + 4 * window]
                row = (doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                yield row + (piece,) if with_ids else row

    return map_rows(docs, {"id": F.col(id_col).cast("bigint"), "text": text_or_empty(text_col)},
                    PIECES + (", ids binary" if with_ids else ""), cut)


def place_pieces(pieces: DataFrame, groups: int, window: int = 4096) -> DataFrame:
    """Give each piece its sequence and its offset there.

    Pieces are dealt evenly over ``groups``, each packed on its own, so a task
    holds only a few numbers for each of its pieces. Each group leaves
    about one window partly filled.
    """
    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "length", "ids_crc32"], kind="stable")
        placed = best_fit_decreasing(group["length"].tolist(), window)
        return group.assign(sequence_id=[(int(key[0]) << 32) + w for w, _ in placed],
                            offset=[o for _, o in placed]).drop(columns="pack_group")

    dealt = pieces.withColumn(
        "pack_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack, PLACED)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096,
                   docs_per_group: int = 20_000, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32, doc_tokens, sequence_id and offset in the sequence. Each
    id of a document lies in exactly one piece, and the pieces of a sequence
    follow each other without gaps. A null or empty text packs its end id
    alone; repeated rows are packed each on its own; an empty table
    gives no rows. ``docs_per_group`` sets how many documents are packed
    together, and so the memory of a packing task.
    """
    groups = max(1, -(-docs.count() // docs_per_group))
    return place_pieces(document_pieces(docs, tokenizer_path, end_id, window, id_col, text_col),
                        groups, window)
