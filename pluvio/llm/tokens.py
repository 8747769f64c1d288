"""Fast exact encoding with a ``tokenizers`` file.

The library encodes a text piece by piece anyway; most pieces repeat. A
:class:`PieceEncoder` cuts a text where no token can cross, asks the library
for each distinct piece once, and joins the remembered ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np

#: White space before a space or line break: there the next piece may begin earlier.
_RUN = re.compile(r"\s[ \n]")
#: The cut points of texts with such runs.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


#: A sign that tokenizers keep apart from the white space and the words around it.
_MARK = " \x01"
#: New pieces in one call of the library: it slows down on longer texts.
_LEARNT_AT_ONCE = 256


def split_pieces(text: str) -> tuple[str, list[str]]:
    """The piece that starts a text, and the keys of the later ones.

    A later piece begins with a space, which its key leaves out, or with a line
    break, which its key keeps.
    """
    if _RUN.search(text):
        first, *rest = _CUT.split(text)
        return first, [piece[1:] if piece[0] == " " else piece for piece in rest]
    first, *rest = text.replace("\n", " \n").split(" ")
    return first, rest


def piece_text(key: str) -> str:
    """The text of a later piece."""
    return key if key[:1] == "\n" else " " + key


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, to be shipped to the tasks (a few MB at most)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_rows(encoder: PieceEncoder, rows: Iterable[tuple[int, str]],
                at_once: int = 128) -> Iterator[tuple[int, bytes]]:
    """(id, text) rows to (id, token ids), a bounded number of texts at a time."""
    for some in batched(rows, at_once):
        yield from zip((doc_id for doc_id, _ in some),
                       encoder.encode_all([text for _, text in some]))


class RememberedPieces:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes, put together from pieces.

    A cut before a space or line break that follows a non-space is safe for
    tokenizers that either drop white space or attach one leading space to a
    word: both process the two sides independently. At most ``max_pieces`` are remembered, and none of
    over ``longest`` letters, which bounds the memory; neither ever changes a result. Subclasses
    encode later pieces by their keys, and the pieces that start a text.
    """

    def __init__(self, max_pieces: int = 800_000, longest: int = 64):
        self._max, self._longest = max_pieces, longest
        self._known: dict[str, bytes] = {}    # later pieces, by their key

    def _learn(self, keys: set[str]) -> None:
        raise NotImplementedError

    def _one_by_one(self, pieces: Sequence[str]) -> list[bytes]:
        raise NotImplementedError

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Encode some texts at once, asking the library for all new pieces together."""
        split = [split_pieces(text) for text in texts]
        known = self._known
        missing = {key for _, keys in split for key in keys if key not in known}
        if len(known) + len(missing) > self._max:
            known.clear()
            missing = {key for _, keys in split for key in keys}
        self._learn(missing)
        starts = list({start for start, _ in split})
        first = dict(zip(starts, self._one_by_one(starts)))
        found = [first[start] + b"".join([known[key] for key in keys]) for start, keys in split]
        for key in missing:
            if len(key) > self._longest:
                del known[key]
        return found


class PieceEncoder(RememberedPieces):
    """Encodes by a ``tokenizers`` file that keeps a word apart from a comma or full stop behind it.

    Special tokens' strings in a text are found as the file says, or read as ordinary text if ``plain``.
    """

    def __init__(self, tokenizer_json: str, plain: bool = False, **bounds: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__(**bounds)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = plain
        # Learnt pieces are encoded together, each followed by this mark.
        self._mark = self._ids(_MARK)
        # Plain words need no mark: their first token begins with a space, or their last one ends the word.
        self._suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self._edge[[i for token, i in vocabulary.items()
                    if (token.endswith(self._suffix) if self._suffix else token[0] == "\u0120")]] = True
        self._signs = {sign: self._ids(sign).tobytes() for sign in ",."}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, keys: set[str]) -> None:
        known = self._known
        closed = [key for key in keys if key[-1:] in self._signs and key[:-1].isalpha()]
        words = {key for key in keys if key.isalpha()}
        words.update(key[:-1] for key in closed if key[:-1] not in known and len(key) <= self._longest)
        for some in batched(words, _LEARNT_AT_ONCE):
            known.update(zip(some, self._words(some)))
        closed = [key for key in closed if key[:-1] in known]
        known.update((key, known[key[:-1]] + self._signs[key[-1]]) for key in closed)
        others = list(keys.difference(words, closed))
        known.update(zip(others, self._pieces([piece_text(key) for key in others])))

    def _words(self, words: Sequence[str]) -> list[bytes]:
        """Encode plain words, each with a space before it, and cut the ids between them."""
        ids = self._ids(" " + " ".join(words))
        edges = np.flatnonzero(self._edge[ids])
        if len(edges) != len(words):  # some letter is split off by this tokenizer
            return self._pieces([" " + word for word in words])
        starts = 4 * (np.append(0, edges[:-1] + 1) if self._suffix else edges)
        data, starts = ids.tobytes(), starts.tolist()
        return [data[start:end] for start, end in zip(starts, [*starts[1:], len(data)])]

    def _pieces(self, pieces: Sequence[str]) -> list[bytes]:
        """Encode pieces that begin with white space, some in each call, and cut the ids at the marks."""
        found: list[bytes] = []
        for some in batched(pieces, _LEARNT_AT_ONCE):
            joined = _MARK.join(some)
            if joined.count(_MARK[1]) >= len(some):  # the sign stands in a piece itself
                found += self._one_by_one(some)
                continue
            ids = self._ids(joined)
            after = 4 * (np.flatnonzero(ids == self._mark[-1]) + 1) if len(some) > 1 else ids[:0]
            data, starts = ids.tobytes(), [0, *after.tolist()]
            mark = 4 * len(self._mark)
            found += [data[start:end - mark] for start, end in zip(starts, [*starts[1:], len(data) + mark])]
        return found

    def _one_by_one(self, pieces: Sequence[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps its pieces from task to task."""
    return PieceEncoder(tokenizer_json)
