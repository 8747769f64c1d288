"""Count a tokenizer's tokens without producing them.

A byte-level BPE vocabulary is compiled into a deterministic transducer. It
reads a word byte by byte, and every transition carries the number of tokens
by which the count of the text read so far changes. Transitions are compiled
when they are first needed and kept for later texts, until there are too many states.

What a stretch of text does to the transducer is a state map: from each state
at its start to the state at its end and the tokens counted. State
maps compose associatively, so a text is cut into chunks whose maps
are combined by a prefix scan. Between words the transducer is always
in its first state, so the map of a whole piece is one number, worked out
once for each distinct piece.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_rows, text_or_empty
from pluvio.llm.bpe_codec import SPLIT_PATTERN
from pluvio.llm.tokens import piece_text, read_tokenizer, split_pieces

#: state -> (state after the chunk, tokens counted in it)
StateMap = dict[int, tuple[int, int]]


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class CountingTransducer:
    """A BPE vocabulary as a transducer that emits token counts.

    The last token of an encoded prefix is the only token that ends there and
    may follow the last token of the prefix before it. So a state needs to
    remember just the recent positions where a longer token may still have
    begun: for each, the text since then, the last token before it, and
    the count there relative to now.
    """

    START = 0

    def __init__(self, vocabulary: Iterable[bytes], merges: Iterable[tuple[bytes, bytes]],
                 max_states: int = 400_000):
        self._max = max_states
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._tokens = {t for t in vocabulary if len(self.merge(t)) == 1}
        self._growing = {t[:i] for t in self._tokens for i in range(len(t))}
        self._start_again()

    def _start_again(self, state: int = START) -> int:
        """Forget what was compiled, except for ``state``. Returns its new number."""
        kept = self._states[state] if state != self.START else None
        self._follows: dict[tuple[bytes, bytes], bool] = {}
        # A state: (text since a possible token start, last token before it, relative count)
        self._states: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._edges: list[StateMap] = []  # for each state: byte -> (state, tokens)
        first = self._number(((b"", None, 0),))
        return self._number(kept) if kept else first

    def _number(self, state: tuple) -> int:
        number = self._numbers.setdefault(state, len(self._states))
        if number == len(self._states):
            self._states.append(state)
            self._edges.append({})
        return number

    def merge(self, text: bytes) -> list[bytes]:
        """The tokens of a short text, by applying the merges in their order."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self._ranks.get(pair, 1 << 60), i)
                           for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, last: bytes | None, token: bytes) -> bool:
        if last is None:
            return True
        known = self._follows.get((last, token))
        if known is None:
            known = self._follows[last, token] = self.merge(last + token) == [last, token]
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Work out a transition: the token that now ends the text, and the new state."""
        added = bytes([byte])
        starts = self._states[state]
        token, emitted = next((text + added, count + 1) for text, last, count in starts
                              if text + added in self._tokens
                              and self._may_follow(last, text + added))
        after = (*((text + added, last, count - emitted) for text, last, count in starts
                   if text + added in self._growing), (b"", token, 0))
        number = self._number(after)
        self._edges[state][byte] = number, emitted
        return number, emitted

    def run(self, state: int, text: bytes) -> tuple[int, int]:
        """The state after reading ``text`` from ``state``, and the tokens counted."""
        edges, total = self._edges, 0
        for byte in text:
            edge = edges[state].get(byte) or self._compile(state, byte)
            state = edge[0]
            total += edge[1]
        return state, total

    def count(self, word: bytes, chunk: int = 1024, at_once: int = 64) -> int:
        """Tokens of one word; long ones by composing the state maps of their chunks, some at once."""
        state, total = self.START, 0
        for some in batched(range(0, len(word), chunk), at_once):
            if len(self._states) + len(self._follows) > self._max:
                state = self._start_again(state)
            if len(word) <= chunk:
                return self.run(state, word)[1]
            maps = self.state_maps([word[i:i + chunk] for i in some], state)
            state, tokens = compose_all(maps)[state]
            total += tokens
        return total

    def state_maps(self, chunks: list[bytes], entry: int = START) -> list[StateMap]:
        """The map of each chunk, for every state in which it can be entered.

        The first is entered in ``entry``; for the others the first state is a guess. Each round then adds the states in which the chunk before
        can end, until nothing is new.
        """
        maps: list[StateMap] = [{self.START: self.run(self.START, c)} for c in chunks]
        maps[0][entry] = self.run(entry, chunks[0])
        changed = True
        while changed:
            changed = False
            for before, own, text in zip(maps, maps[1:], chunks[1:]):
                for state, _ in list(before.values()):
                    if state not in own:
                        own[state] = self.run(state, text)
                        changed = True
        return maps


def compose(first: StateMap, second: StateMap) -> StateMap:
    """The map of two neighbouring stretches."""
    return {state: (second[middle][0], count + second[middle][1])
            for state, (middle, count) in first.items()}


def compose_all(maps: list[StateMap]) -> StateMap:
    """Combine neighbouring maps level by level, as a parallel scan does."""
    while len(maps) > 1:
        maps = [compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                for i in range(0, len(maps), 2)]
    return maps[0]


class TokenCounter:
    """Token counts of whole texts for a byte-level BPE ``tokenizers`` file."""

    def __init__(self, tokenizer_json: str, max_pieces: int = 800_000, longest: int = 64,
                 max_states: int = 400_000):
        spec = json.loads(tokenizer_json)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizers can be compiled")
        alphabet = byte_alphabet()
        special = {t["content"] for t in spec["added_tokens"]}
        def raw(token: str) -> bytes:
            return bytes(alphabet[c] for c in token)

        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self._transducer = CountingTransducer(
            [raw(t) for t in spec["model"]["vocab"] if t not in special],
            [(raw(a), raw(b)) for a, b in pairs], max_states)
        self._special = regex.compile("|".join(map(regex.escape, sorted(special)))) if special else None
        self._words = regex.compile(SPLIT_PATTERN)
        self._max, self._longest = max_pieces, longest
        self._later: dict[str, int] = {}

    def count(self, text: str) -> int:
        first, rest = split_pieces(text)
        later = self._later
        try:
            return self._count_piece(first) + sum([later[key] for key in rest])
        except KeyError:
            missing = {key for key in rest if key not in later}
            if len(later) + len(missing) > self._max:
                later.clear()
                missing = set(rest)
            for key in missing:
                later[key] = self._count_piece(piece_text(key))
            total = self._count_piece(first) + sum([later[key] for key in rest])
            for key in missing:  # long pieces hardly repeat
                if len(key) > self._longest:
                    del later[key]
            return total

    def _count_piece(self, piece: str) -> int:
        """Special strings count as one token each and split the text around them."""
        found = len(self._special.findall(piece)) if self._special else 0
        parts = self._special.split(piece) if found else [piece]
        return found + sum(self._transducer.count(word.encode())
                           for part in parts for word in self._words.findall(part))


@lru_cache(maxsize=1)
def worker_counter(tokenizer_json: str) -> TokenCounter:
    """The counter of this Python worker, compiled once and kept from task to task."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text as the tokenizer would give them.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens). Null and empty texts have 0 bytes and 0 tokens; repeated
    rows are counted each; an empty table gives an empty result. Very long texts are counted whole.
    Other columns are ignored, whatever their names.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        counter = worker_counter(tokenizer.value)
        for doc_id, text, n_bytes in rows:
            tokens = counter.count(text)
            yield doc_id, n_bytes, tokens, tokens > limit

    text = text_or_empty(text_col)
    return map_rows(docs, {"id": F.col(id_col).cast("bigint"), "text": text,
                           "n_bytes": F.octet_length(text).cast("bigint")},
                    "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean", run)
