"""Align the tokens of two tokenizers by the bytes they stand for.

Wherever a token of both ends at the same byte, a group ends: the tokens since the last such
place, and the two that end here are linked. Most groups are one token and its twin, the
token of the other vocabulary with the same bytes. These are known in advance, so they
are counted in a vector as long as the vocabulary. Only the other links are
counted by a shuffle of pairs.

Texts are encoded piece by piece, since neither tokenizer has a token that crosses from a word to the
space or line break behind it.
"""

from __future__ import annotations

import hashlib
import json
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_rows, stored, text_or_empty
from pluvio.llm.tokens import PieceEncoder, RememberedPieces, read_tokenizer

ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
           "count_sum bigint, groups_sha256 string")
#: Links in a block of documents. Only a single longer document makes a larger block.
BLOCK_LINKS = 1 << 20
#: A link is one number: the first vocabulary's id above the 32 bits of the second's.
LOW = 0xFFFFFFFF


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class SentencePieces(RememberedPieces):
    """Encodes texts that begin with a space by a sentencepiece model, which adds that space itself.

    Its tokens hold spaces only at their start, and line breaks only as single bytes.
    """

    def __init__(self, model: bytes, **bounds: int):
        from sentencepiece import SentencePieceProcessor

        super().__init__(**bounds)
        self.model = SentencePieceProcessor(model_proto=model)
        self._space = self.model.piece_to_id("▁")

    def _learn(self, keys: set[str]) -> None:
        keys = list(keys)
        for key, ids in zip(keys, self.model.encode(keys, num_threads=1)):
            # A line break takes no added space; a space alone has no text to add it to.
            ids = ids[1:] if key[:1] == "\n" else ids or [self._space]
            self._known[key] = np.array(ids, "<u4").tobytes()

    def _one_by_one(self, pieces: Sequence[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes()
                for ids in self.model.encode([piece[1:] for piece in pieces], num_threads=1)]


class Vocabulary:
    """The bytes of each token, and its name followed by a sign within and at the end of a group."""

    def __init__(self, tokens: list[bytes], within: str, last: str):
        self.tokens = tokens
        self._lengths = np.array([len(token) for token in tokens], np.int64)
        self._names = np.array([[f"{i}{sign}".encode() for i in range(len(tokens))]
                                for sign in (within, last)], object)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self._lengths[ids])

    def names(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self._names[last.astype(np.int8), ids]

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class Aligner:
    """Aligns texts by a byte-level BPE (A) and a sentencepiece model (B)."""

    def __init__(self, tokenizer_json: str, piece_model: bytes, **bounds: int):
        bounds = {"max_pieces": 600_000} | bounds
        self._a = PieceEncoder(tokenizer_json, plain=True, **bounds)
        self._b = SentencePieces(piece_model, **bounds)
        letters = byte_letters()
        spec = json.loads(tokenizer_json)
        names = {i: name for name, i in spec["model"]["vocab"].items()}
        self._a_words = Vocabulary([bytes(letters[c] for c in names.get(i, ""))
                                    for i in range(max(names) + 1)], ",", "|")
        model = self._b.model
        self._b_words = Vocabulary([bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                                    else model.id_to_piece(i).replace("▁", " ").encode()
                                    for i in range(model.get_piece_size())], ",", ";")
        self.b_size = model.get_piece_size()
        # Where a plain piece has the same byte as a byte piece, the plain one is the twin.
        plain_last = sorted(range(self.b_size), key=lambda i: not model.is_byte(i))
        of_bytes = {self._b_words.tokens[i]: i for i in plain_last
                    if not model.is_control(i) and not model.is_unknown(i)}
        #: For each id of A the id of B with the same bytes, or -1.
        self.twins = np.array([of_bytes.get(token, -1) for token in self._a_words.tokens], np.int64)

    def align(self, texts: list[str]) -> list[tuple[int, int, bytes, str]]:
        """(tokens of A, tokens of B, links, digest of the groups) of each text, read after a space.

        A text has no tokens if it is empty, or if the tokens' bytes differ from its own.
        """
        spaced = [" " + text for text in texts]
        found = []
        for text, data, *ids in zip(texts, spaced, self._a.encode_all(spaced), self._b.encode_all(spaced)):
            a, b = (np.frombuffer(each, "<u4") for each in ids)
            data = data.encode("utf-8", "replace")
            if not text or self._a_words.spell(a) != data or self._b_words.spell(b) != data:
                found.append((0, 0, b"", ""))
            else:
                found.append((len(a), len(b), *self._link(a, b, len(data))))
        return found

    def _link(self, a: np.ndarray, b: np.ndarray, size: int) -> tuple[bytes, str]:
        a_ends, b_ends = self._a_words.ends(a), self._b_words.ends(b)
        at_end = np.zeros(size + 1, np.int8)
        at_end[a_ends] = 1
        at_end[b_ends] += 1
        a_last, b_last = at_end[a_ends] == 2, at_end[b_ends] == 2
        links = a[a_last].astype(np.int64) << 32 | b[b_last]
        # In the digest the tokens of A come before those of B in each group.
        a_stops, b_stops = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        before_a = np.append(0, b_stops[:-1])
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + np.repeat(before_a, np.diff(a_stops, prepend=0))] = self._a_words.names(a, a_last)
        names[np.arange(len(b)) + np.repeat(a_stops, np.diff(b_stops, prepend=0))] = self._b_words.names(b, b_last)
        return links.tobytes(), hashlib.sha256(b"".join(names.tolist())[:-1]).hexdigest()


@lru_cache(maxsize=1)
def _worker_aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """The aligner of this Python worker, which keeps its pieces from task to task."""
    return Aligner(tokenizer_json, piece_model)


def align_documents(docs: DataFrame, bpe_path: str, piece_path: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Align the tokens of every whole text, and rate its links by how common they are.

    Returns one row per document: doc_id, the tokens of both tokenizers (n_a, n_b), n_groups,
    n_links, n_best (links that are the most common ones of their B token in all texts,
    ties included), count_sum (how often each of its links occurs in all texts, summed) and groups_sha256 (of the
    groups written as ``a1,a2|b1;a3|b2,b3``).

    Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have zeros and an empty
    digest. Repeated rows each count. Texts may have any length, other columns are not read, and an
    empty table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    with open(piece_path, "rb") as f:
        models = context.broadcast((read_tokenizer(bpe_path), f.read()))

    def work(rows: Iterator[tuple]) -> Iterable[tuple]:
        aligner = _worker_aligner(*models.value)
        twins = np.zeros(len(aligner.twins), np.int64)
        number, held, links = TaskContext.get().partitionId() << 32, [], 0
        for some in batched(rows, 64):
            for (doc_id, _), found in zip(some, aligner.align([text for _, text in some])):
                held.append((doc_id, *found))
                links += len(found[2]) // 8
            if links >= BLOCK_LINKS or len(held) >= 65_536:
                yield number, *_block(held, aligner.twins, twins), None
                number, held, links = number + 1, [], 0
        if held:
            yield number, *_block(held, aligner.twins, twins), None
        if twins.any():
            yield None, None, None, None, twins.tolist()

    blocks = stored(map_rows(
        docs, {"id": F.col(id_col).cast("bigint"), "text": text_or_empty(text_col)},
        "block bigint, docs binary, pairs array<bigint>, uses array<int>, twins array<bigint>", work, 4), "aligned")

    # Links between twins: one number for each token of the first vocabulary.
    twin_uses = (blocks.where("twins IS NOT NULL").select(F.posexplode("twins").alias("a", "uses"))
                 .where("uses > 0").groupBy("a").agg(F.sum("uses").alias("uses")).toPandas())
    # Other links: each block sends a pair once, so that no pair has more rows than there are blocks.
    sent = (blocks.where("block IS NOT NULL")
            .select("block", F.explode(F.arrays_zip("pairs", "uses")).alias("sent"))
            .select("block", F.col("sent.pairs").alias("pair"), F.col("sent.uses").alias("uses")))
    totals = stored(sent.groupBy("pair").agg(F.sum("uses").alias("total")), "pairs")
    most = (totals.groupBy(F.col("pair").bitwiseAND(F.lit(LOW)).alias("b"))
            .agg(F.max("total").alias("most")).toPandas())
    answers = (sent.join(totals, "pair").groupBy("block")
               .agg(F.array_sort(F.collect_list(F.struct("pair", "total"))).alias("told"))
               .select("block", F.col("told.total").alias("totals")))
    # As long as the two vocabularies, whatever the table's size.
    common = context.broadcast((dict(zip(twin_uses["a"], twin_uses["uses"])), dict(zip(most["b"], most["most"]))))

    def rate(rows: Iterator[tuple]) -> Iterable[tuple]:
        aligner = _worker_aligner(*models.value)
        uses = np.zeros(len(aligner.twins), np.int64)
        highest = np.zeros(aligner.b_size, np.int64)
        for known, into in zip(common.value, (uses, highest)):
            into[np.fromiter(known.keys(), np.int64)] = np.fromiter(known.values(), np.int64)
        twin = np.flatnonzero(aligner.twins >= 0)
        np.maximum.at(highest, aligner.twins[twin], uses[twin])
        for data, totals in rows:
            ids, sizes, digests, pairs, place = pickle.loads(data)
            a, b = pairs >> 32, pairs & LOW
            count = uses[a]
            count[aligner.twins[a] != b] = totals or []
            ends = np.cumsum(sizes[:, 2])
            sums = [np.concatenate([[0], np.cumsum(each[place])])
                    for each in (count == highest[b], count)]
            best, summed = (s[ends] - s[ends - sizes[:, 2]] for s in sums)
            yield from zip(ids, *sizes.T.tolist(), sizes[:, 2].tolist(), best.tolist(), summed.tolist(), digests)

    told = blocks.where("block IS NOT NULL").select("block", "docs").join(answers, "block", "left")
    return map_rows(told, {"docs": F.col("docs"), "totals": F.col("totals")}, ALIGNED, rate)


def _block(held: list[tuple], twins: np.ndarray, counted: np.ndarray) -> tuple[bytes, list[int], list[int]]:
    """Pack some documents. Links of twins are added to ``counted``, the others returned as pairs and uses."""
    ids, n_a, n_b, linked, digests = zip(*held)
    pairs, place, uses = np.unique(np.frombuffer(b"".join(linked), "<i8"), return_inverse=True,
                                   return_counts=True)
    a = pairs >> 32
    twin = twins[a] == (pairs & LOW)
    counted[a[twin]] += uses[twin]
    sizes = np.array([n_a, n_b, [len(each) // 8 for each in linked]], np.int64).T
    place = place.astype(np.uint16 if len(pairs) <= 1 << 16 else np.uint32)
    return (pickle.dumps((ids, sizes, digests, pairs, place), protocol=5),
            pairs[~twin].tolist(), uses[~twin].tolist())
