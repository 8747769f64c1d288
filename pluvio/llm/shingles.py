"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np

_POWER = 0x9E3779B97F4A7C15
_PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                    0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
#: Lower-cases A-Z and turns the white space that parts words into 0.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[[32, 9, 10, 11, 12, 13]] = 0


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers; different ones stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: list[str], words: int = 5) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct ``words``-word shingles.

    A text with fewer words has its whole sequence as the only shingle; one
    without words has none. ``words`` may be up to 5.
    """
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = _BYTES[np.frombuffer(b" ".join(encoded) + b" ", np.uint8)]
    ends = np.cumsum([len(e) + 1 for e in encoded])
    inside = data != 0
    edge = np.diff(inside, prepend=False)
    bounds = np.flatnonzero(edge)
    first, last = bounds[::2], bounds[1::2]  # the data ends in white space
    if not len(first):
        return [np.zeros(0, np.uint64)] * len(texts)
    at = np.arange(len(data)) - np.repeat(first, np.diff(first, append=len(data)))[:len(data)] \
        if first[0] == 0 else np.arange(len(data)) - np.repeat(
            np.concatenate([[0], first]), np.diff(np.concatenate([[0], first, [len(data)]])))
    powers = np.cumprod(np.full(int((last - first).max()) + 1, _POWER, np.uint64))
    values = data.astype(np.uint64) * powers[np.minimum(at, len(powers) - 1)]
    word = mix(np.add.reduceat(values, first))
    padded = np.concatenate([word, np.zeros(words, np.uint64)])
    run = sum(padded[i:i + len(word)] * _PLACES[i] for i in range(words))
    run = mix(run)
    found, start = [], 0
    for stop in np.searchsorted(first, ends).tolist():
        count = stop - start
        if count >= words:
            found.append(np.unique(run[start:stop - words + 1]))
        elif count:
            short = (word[start:stop] * _PLACES[:count]).sum(keepdims=True) + np.uint64(count)
            found.append(mix(short))
        else:
            found.append(word[:0])
        start = stop
    return found
