"""Byte-level BPE encoding and decoding with a local rank file.

``tiktoken`` does the merging. Long texts are first cut at safe boundaries,
where the split pattern always starts a new match, so the library works on
short stretches and gives the same ids as for the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_rows, text_or_empty

#: The split pattern of the rank files: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: White space after a non-space always starts a match of the pattern.
_SAFE = re.compile(r"(?<=\S)(?=[ \n])")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def safe_stretches(text: str, length: int = 16_384) -> Iterator[str]:
    """Cut a text at safe boundaries into stretches of about ``length``."""
    start = 0
    while len(text) - start > length:
        cut = _SAFE.search(text, start + length)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class BytePairCodec:
    """Encode whole texts to ids, and ids back to their raw bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import tiktoken

        self._encoding = tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks,
                                           special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) <= 16_384:
            return self._encoding.encode_ordinary(text)
        return [i for part in safe_stretches(text) for i in self._encoding.encode_ordinary(part)]

    def decode(self, ids: list[int]) -> bytes:
        return self._encoding.decode_bytes(ids)


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN,
                     id_col: str = "doc_id", text_col: str = "text",
                     digest: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, n_tokens, ids (array<int>) and decoded (binary). With
    ``digest`` the last two are SHA-256 sums instead: ids_sha256 of the decimal
    ids joined by commas and decoded_sha256 of the bytes, so that large ids
    and texts need not leave the task. Null texts count as empty and
    have no tokens; repeated rows give repeated results; an empty table gives an empty
    result. Very long texts are encoded whole, stretch by stretch. Other columns are
    ignored, whatever their names.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        codec = BytePairCodec(ranks.value, pattern)
        names = [str(i) for i in range(max(ranks.value.values(), default=0) + 1)]
        for doc_id, text in rows:
            ids = codec.encode(text)
            decoded = codec.decode(ids)
            if digest:
                joined = ",".join([names[i] for i in ids]).encode()
                yield (doc_id, len(ids), hashlib.sha256(joined).hexdigest(),
                       hashlib.sha256(decoded).hexdigest())
            else:
                yield doc_id, len(ids), ids, decoded

    outputs = ("ids_sha256 string, decoded_sha256 string" if digest
               else "ids array<int>, decoded binary")
    return map_rows(docs, {"id": F.col(id_col).cast("bigint"), "text": text_or_empty(text_col)},
                    f"doc_id bigint, n_tokens bigint, {outputs}", run)
