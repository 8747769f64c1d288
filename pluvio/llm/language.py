"""Identify the language of a text by the languages that know its n-grams.

Up to 64 languages share a Bloom filter whose slots hold a bit for each language; more
languages take more filters. Looking up an n-gram combines its slots with a bitwise and, which
leaves the bits of all languages that contain it. A text's
language is the one with the most n-grams, after taking off those that the
filter would report by chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.arrow import hand_over_little, keep_rows, map_rows, stored, text_or_empty
from pluvio.llm.letters import SPACE, fold, held_out, label_counts, sampled

UNDETERMINED = "und"
SLOT_BITS = 20
#: Languages in one filter: the bits of its slots.
SHARING = 64
#: Rarer n-grams, as a share of a language's, tell more of single texts than of the language.
LEAST_RATE = 1e-6
#: N-grams that a task holds before it counts them.
COUNTED_AT_ONCE = 2_000_000
#: Odd multipliers: four to hash the letters of an n-gram, then one for each slot.
_LETTERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_SLOTS = np.array([0x165667B1, 0xD3A2646D], np.uint32)


def ngram_hashes(letters: np.ndarray) -> np.ndarray:
    """A hash of the four letters from each position on."""
    padded = np.concatenate([letters, np.full(3, SPACE, np.uint32)])
    hashes = padded[:len(letters)] * _LETTERS[0]
    for i in range(1, 4):
        hashes += padded[i:i + len(letters)] * _LETTERS[i]
    hashes ^= hashes >> np.uint32(15)
    return hashes


def count_ngrams(rows: DataFrame) -> DataFrame:
    """How often each n-gram occurs in each language: lang, gram and count, for rows of (lang, text)."""
    schema = "lang string, gram bigint, count bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                texts: dict[str, list[str]] = {}
                for lang, text in zip(*(c.to_pylist() for c in batch.slice(at, 128).columns)):
                    texts.setdefault(lang, []).append(text)
                for lang, own in texts.items():
                    letters, _ = fold(own)
                    held.setdefault(lang, []).append(ngram_hashes(letters)[letters != SPACE])
                    size += len(held[lang][-1])
                if size >= COUNTED_AT_ONCE:
                    yield from counted(held)
                    held, size = {}, 0
        yield from counted(held)

    def counted(held: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, found in held.items():
            grams, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(grams)), pa.array(grams.astype(np.int64)),
                 pa.array(counts.astype(np.int64))], names=["lang", "gram", "count"])

    hand_over_little(rows)
    return (rows.select("lang", "text").mapInArrow(run, schema)
            .groupBy("lang", "gram").agg(F.sum("count").alias("count")))


class LanguageFilters:
    """The filters of all languages, each shared by up to 64 of them."""

    def __init__(self, languages: list[str], slots: list[np.ndarray]):
        self.languages, self.slots = languages, slots
        filled = [float(((own >> own.dtype.type(i)) & own.dtype.type(1)).mean())
                  for own, names in zip(slots, batched(languages, SHARING)) for i in range(len(names))]
        #: The chance that a language seems to hold an n-gram that it doesn't.
        self.chance = np.array([f ** len(_SLOTS) for f in filled])

    def shares(self, letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text its n-grams, and the share of them that each language knows."""
        hashes = ngram_hashes(letters)
        places = [(hashes * multiplier) >> np.uint32(32 - SLOT_BITS) for multiplier in _SLOTS]
        counted = letters != SPACE
        total = np.add.reduceat(counted, starts, dtype=np.int64)
        hits = []
        for slots, names in zip(self.slots, batched(self.languages, SHARING)):
            known = slots[places[0]]
            for place in places[1:]:
                known &= slots[place]
            known *= counted
            hits += [np.add.reduceat((known >> known.dtype.type(i)) & known.dtype.type(1),
                                     starts, dtype=np.int64) for i in range(len(names))]
        some = np.maximum(total, 1)[:, None]
        return total, np.clip((np.stack(hits, axis=1) / some - self.chance) / (1 - self.chance + 1e-9), 0, 1)

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        """The language of each text and the share of n-grams that it knows."""
        if not texts:
            return []
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        total, shares = self.shares(*fold(texts))
        best = shares.argmax(axis=1)
        return [(self.languages[i], float(s[i])) if n else (UNDETERMINED, 0.0)
                for n, i, s in zip(total.tolist(), best.tolist(), shares)]


def fit_filters(docs: DataFrame, docs_per_language: int | None = None, id_col: str = "doc_id",
                text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Learn from all documents, or from about ``docs_per_language`` of each language if it is given.

    Held-out documents and those without a text or a language are never used. An n-gram belongs to a
    language if it is repeated there, makes up a millionth of its n-grams, and is at least a fifth as
    frequent as in the language that uses it most.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(lang_col).alias("lang"))
    usable = rows.where(~held_out(F.col("id")) & F.col("lang").isNotNull()
                        & F.col("text").isNotNull())
    counts = label_counts(usable, "lang")
    if docs_per_language:
        usable = sampled(usable, F.col("id"), "lang", docs_per_language, counts)
    ngrams = stored(count_ngrams(usable), "ngrams")
    totals = ngrams.groupBy("lang").agg(F.sum("count").alias("total"))
    rates = (ngrams.where("count > 1").join(F.broadcast(totals), "lang")
             .select("lang", "gram", (F.col("count") / F.col("total")).alias("rate"))
             .where(F.col("rate") >= LEAST_RATE))
    most = F.max("rate").over(Window.partitionBy("gram"))
    known = rates.withColumn("most", most).where("rate >= 0.2 * most")
    names = sorted(counts)
    slots = [np.zeros(1 << SLOT_BITS, np.uint8 if len(some) <= 8 else np.uint64)
             for some in batched(names, SHARING)]
    # As many rows as the filters have slots, at most.
    found = _filled_slots(known, names).toArrow()
    number, slot, bits = (found.column(c).to_numpy() for c in ("number", "slot", "bits"))
    for i, own in enumerate(slots):
        own[slot[number == i]] = bits[number == i].view(np.uint64).astype(own.dtype)
    return LanguageFilters(names, slots)


def _filled_slots(known: DataFrame, names: list[str]) -> DataFrame:
    """The slots of each filter that the n-grams of its languages fill, with a bit for each language."""
    places = {name: divmod(i, SHARING) for i, name in enumerate(names)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.array([places[lang] for lang in batch.column(0).to_pylist()], np.int64).reshape(-1, 2)
            bits = (np.uint64(1) << place[:, 1].astype(np.uint64)).view(np.int64)
            grams = batch.column(1).to_numpy().astype(np.uint32)
            for multiplier in _SLOTS:
                slot = ((grams * multiplier) >> np.uint32(32 - SLOT_BITS)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(place[:, 0]), pa.array(slot), pa.array(bits)],
                                                 names=["number", "slot", "bits"])

    return (known.select("lang", "gram").mapInArrow(run, "number bigint, slot bigint, bits bigint")
            .groupBy("number", "slot").agg(F.bit_or("bits").alias("bits")))


def identify_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text, from the text alone.

    Returns doc_id, held_out, lang_pred and score (0 to 1: the share of the text's
    n-grams that the language knows). Texts that are null or have no letters
    are ``und`` with score 0. Equal shares go to the first language by name. Repeated rows are
    told each, and an empty table gives an empty result. Very long texts are read whole. Other
    columns are ignored, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for some in batched(rows, 128):
            found = shared.value.identify([text for _, _, text in some])
            for (doc_id, held, _), (name, score) in zip(some, found):
                yield doc_id, held, name, score

    return map_rows(docs, {"id": F.col(id_col).cast("bigint"),
                           "held": F.coalesce(held_out(F.col(id_col)), F.lit(False)),
                           "text": text_or_empty(text_col)},
                    "doc_id bigint, held_out boolean, lang_pred string, score double", run)


def keep_identified(docs: DataFrame, filters: LanguageFilters, least_share: float = 0.2,
                    text_col: str = "text") -> DataFrame:
    """The documents that are in one of the languages.

    Documents without letters go, and those of which the best language knows less than
    ``least_share`` of the n-grams. Repeated rows stay or go together; all columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def judge():
        return lambda texts: [name != UNDETERMINED and score >= least_share
                              for name, score in shared.value.identify(texts)]

    return keep_rows(docs, text_col, judge)
