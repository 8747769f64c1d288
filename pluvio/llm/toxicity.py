"""Score texts for toxicity with a small convolutional network.

Words are hashed, and those that tell toxic texts from others have an embedding. Filters over one, two and three
neighbouring words slide over the text; the strongest response of each filter
feeds a logistic unit. The network is trained on all labelled texts: groups of them train it side by
side, and after each round their networks are averaged. Languages differ in how strongly they trigger it, so each gets its
own threshold; scores are shifted so that 0.5 is always the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import keep_rows, map_rows, stored, text_or_empty
from pluvio.llm.language import LanguageFilters, fit_filters
from pluvio.llm.letters import SPACE, fold, held_out

WIDTHS = (1, 2, 3)
BUCKETS = 1 << 20
STEM = 5  # letters of a word's beginning, hashed as a second feature
#: Up to so many labels are sent to every executor (some 200 MB); more are joined by moving the texts.
LABELS_SENT = 5_000_000
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def word_features(letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word stems of all texts (rows), and the row where each text starts.

    Each text opens with a blank row, number 0 in both columns, so that
    filters see an edge and every text has a row; two more blanks close it.
    """
    blank = letters == SPACE
    first = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    counts = np.searchsorted(first, starts)
    rows = np.arange(len(first)) + 3 * np.searchsorted(starts, first, side="right") - 2
    features = np.zeros((len(first) + 3 * len(starts), 2), np.int64)
    if len(first):
        at = np.arange(len(letters)) - np.repeat(
            np.concatenate([[0], first]), np.diff(np.concatenate([[0], first, [len(letters)]])))
        value = np.where(blank, 0, letters).astype(np.uint64) * _POWERS[np.minimum(at, 63)]
        for column, kept in ((0, value), (1, np.where(at < STEM, value, 0))):
            mixed = np.add.reduceat(kept, first) ^ np.uint64(column * 0x51ED27)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            features[rows, column] = 1 + (mixed >> np.uint64(40)).astype(np.int64) % (BUCKETS - 1)
    return features, counts + 3 * np.arange(len(starts))


class ToxicityModel:
    """The trained network, its filters already applied to every embedding."""

    def __init__(self, numbers: np.ndarray, network: dict[str, np.ndarray], filters: LanguageFilters):
        self.numbers, self.filters = numbers, filters
        self.responses = np.einsum("vd,pdf->vpf", network["embed"], network["conv"]).astype(np.float32)
        self.bias, self.weights, self.offset = network["bias"], network["weights"], float(network["offset"][0])
        self.thresholds = np.zeros(max(1, len(filters.languages)))

    def respond(self, numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The network's output for texts given as numbers of embeddings."""
        pooled, _ = strongest(self.responses, numbers, rows)
        return np.maximum(pooled + self.bias, 0) @ self.weights + self.offset

    def raw(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The network's output before the thresholds."""
        features, rows = word_features(letters, starts)
        return self.respond(self.numbers[features], rows)

    def language(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The number of each text's language, judged by the text."""
        if not self.filters.languages:
            return np.zeros(len(starts), np.int64)
        return self.filters.shares(letters, starts)[1].argmax(axis=1)

    def score(self, texts: list[str]) -> np.ndarray:
        """From 0 to 1; 0.5 is the threshold of the text's language."""
        letters, starts = fold(texts)
        output = self.raw(letters, starts) - self.thresholds[self.language(letters, starts)]
        return 1 / (1 + np.exp(-np.clip(output, -30, 30)))


def strongest(responses: np.ndarray, features: np.ndarray, rows: np.ndarray,
              where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each filter's strongest response in each text and, if asked, its row.

    ``responses`` holds for every embedding, filter width and place in the filter the
    response of each filter, so that a filter is a sum of shifted look-ups.
    """
    looked = responses[features[:, 0]] + responses[features[:, 1]]  # rows x places x filters
    sums, place = [], 0
    for width in WIDTHS:
        total = looked[:, place].copy()
        for i in range(1, width):
            total[:-i] += looked[i:, place + i]
        sums.append(total)
        place += width
    every = np.concatenate(sums, axis=1)
    pooled = np.maximum.reduceat(every, rows, axis=0)
    if not where:
        return pooled, None
    ends = [*rows[1:].tolist(), len(every)]
    return pooled, np.stack([start + every[start:end].argmax(axis=0)
                             for start, end in zip(rows.tolist(), ends)])


def telling_words(seen: np.ndarray, least: float = 15.14) -> np.ndarray:
    """For each bucket the number of its embedding, or 0.

    ``seen`` holds how many clean and how many toxic texts have each bucket; all have bucket 0.
    Only buckets that stand in toxic texts more or less often than chance explains get an embedding.
    ``least`` is the likelihood ratio (G) that one unrelated word in ten thousand exceeds.
    """
    texts = seen[:, :1]
    share = seen.sum(axis=0) / max(1, texts.sum())
    ratio = np.zeros(BUCKETS)
    for found, expected in ((seen, texts * share), (texts - seen, texts * (1 - share))):
        ratio += 2 * (found * np.log(np.maximum(found, 1e-9) / np.maximum(expected, 1e-9))).sum(axis=0)
    telling = ratio >= least
    telling[0] = False
    return np.where(telling, np.cumsum(telling), 0).astype(np.int32)


def count_buckets(texts: DataFrame) -> np.ndarray:
    """In how many clean (first row) and toxic (second row) texts each bucket occurs."""
    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        seen = np.zeros((2, BUCKETS), np.int32)
        for some in batched(rows, 64):
            features, starts = word_features(*fold([text for _, text in some]))
            text = np.repeat(np.arange(len(some)), np.diff([*starts, len(features)]))
            once = np.unique(text[:, None] * BUCKETS + features)
            toxic = np.array([label for label, _ in some])[once // BUCKETS]
            for label in (0, 1):
                np.add.at(seen[label], once[toxic == label] % BUCKETS, 1)
        found = np.flatnonzero(seen.any(axis=0))
        yield from zip(found.tolist(), *seen[:, found].tolist())

    counted = map_rows(texts, {"label": F.col("label"), "text": F.col("text")},
                       "bucket bigint, clean bigint, toxic bigint", run)
    # One row for each bucket at most.
    found = counted.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    seen = np.zeros((2, BUCKETS))
    seen[:, found.column("bucket").to_numpy()] = [found.column(c).to_numpy() for c in ("clean", "toxic")]
    return seen


def telling_parts(numbers: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The embeddings' numbers of each text, without most of the neutral words between telling ones.

    No filter is wider than three words, so three neutral ones on either side leave all responses as they are.
    """
    told = numbers.any(axis=1)
    kept = told.copy()
    for distance in range(1, max(WIDTHS) + 1):
        kept[distance:] |= told[:-distance]
        kept[:-distance] |= told[distance:]
    ends = np.append(starts[1:], len(numbers))
    kept[starts] = kept[ends - 1] = kept[ends - 2] = True
    before = np.concatenate([[0], np.cumsum(kept)])
    small = numbers[kept]
    return [small[start:end].tobytes() for start, end in zip(before[starts].tolist(), before[ends].tolist())]


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Some texts' numbers as one array, and the row where each text starts."""
    lengths = np.array([len(part) // 8 for part in parts])
    return np.frombuffer(b"".join(parts), np.int32).reshape(-1, 2), np.cumsum(lengths) - lengths


def new_network(words: int, dims: int, per_width: int, seed: int) -> dict[str, np.ndarray]:
    """Random weights for so many embeddings; number 0, for all neutral words, stays zero."""
    random = np.random.default_rng(seed)
    places, n = sum(WIDTHS), per_width * len(WIDTHS)
    model = {"embed": random.normal(0, 0.1, (words + 1, dims)),
             "conv": random.normal(0, 0.3, (places, dims, per_width)),
             "bias": np.zeros(n), "weights": random.normal(0, 0.3, n), "offset": np.zeros(1)}
    model["embed"][0] = 0
    return {k: v.astype(np.float32) for k, v in model.items()}


def train(model: dict[str, np.ndarray], parts: list[bytes], toxic: np.ndarray, steps: int,
          seed: int) -> dict[str, np.ndarray]:
    """Train the network with Adam on whole passes over some texts, in ``steps`` steps or a few more."""
    random = np.random.default_rng(seed)
    dims, per_width = model["conv"].shape[1:]
    model = {k: v.copy() for k, v in model.items()}
    first = {k: np.zeros_like(v) for k, v in model.items()}
    second = {k: np.zeros_like(v) for k, v in model.items()}
    target = toxic.astype(np.float32)
    # (first place, offset, filter columns) of each shifted look-up
    layout = [(sum(WIDTHS[:w]) + i, i, slice(w * per_width, (w + 1) * per_width))
              for w, width in enumerate(WIDTHS) for i in range(width)]
    batches = max(1, min(len(parts) // 32, steps))
    step = 0
    for _ in range(-(-steps // batches)):
        for chosen in np.array_split(random.permutation(len(parts)), batches):
            step += 1
            features, rows = _joined([parts[i] for i in chosen])
            used, inverse = np.unique(features, return_inverse=True)
            inverse = inverse.reshape(features.shape)
            response = np.einsum("vd,pdf->vpf", model["embed"][used], model["conv"])
            pooled, at = strongest(response, inverse, rows, where=True)
            active = np.maximum(pooled + model["bias"], 0)
            output = active @ model["weights"] + model["offset"][0]
            wrong = (1 / (1 + np.exp(-np.clip(output, -30, 30))) - target[chosen]) / len(chosen)
            back = np.outer(wrong, model["weights"]) * (active > 0)
            grad = {"weights": active.T @ wrong, "offset": wrong.sum(keepdims=True),
                    "bias": back.sum(axis=0), "conv": np.zeros_like(model["conv"]),
                    "embed": np.zeros((len(used), dims), np.float32)}
            for place, shift, columns in layout:
                seen = np.minimum(at[:, columns] + shift, len(features) - 1)
                for column in (0, 1):
                    word = inverse[seen, column]
                    embedded = model["embed"][used[word]]
                    grad["conv"][place] += np.einsum("bf,bfd->df", back[:, columns], embedded)
                    np.add.at(grad["embed"], word,
                              back[:, columns, None] * model["conv"][place].T[None])
            grad["embed"][used == 0] = 0
            rate = 0.01 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for name, value in grad.items():
                rows_of = used if name == "embed" else slice(None)
                first[name][rows_of] = 0.9 * first[name][rows_of] + 0.1 * value
                second[name][rows_of] = 0.999 * second[name][rows_of] + 0.001 * value ** 2
                model[name][rows_of] -= rate * first[name][rows_of] / (
                    np.sqrt(second[name][rows_of]) + 1e-6)
    return model


def _train_together(texts: DataFrame, model: dict[str, np.ndarray], repeats: list[int], steps: int,
                    seed: int) -> dict[str, np.ndarray]:
    """Train the network on each partition of the texts, and average the results."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, labels = [], []
        for batch in batches:
            labels += batch.column(0).to_pylist()
            parts += batch.column(1).to_pylist()
        if not parts:
            return
        toxic = np.array(labels)
        order = np.repeat(np.arange(len(toxic)), np.array(repeats)[toxic])
        trained = train(shared.value, [parts[i] for i in order], toxic[order], steps, seed)
        flat = np.concatenate([value.ravel() for value in trained.values()]).astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(flat))), pa.array(flat * len(parts)), pa.repeat(len(parts), len(flat))],
            names=["place", "value", "texts"])

    # As many rows as the network has weights.
    found = (texts.select("label", "part").mapInArrow(learn, "place bigint, value double, texts bigint")
             .groupBy("place").agg((F.sum("value") / F.sum("texts")).alias("value")).toArrow().sort_by("place"))
    flat = found.column("value").to_numpy().astype(np.float32)
    ends = np.cumsum([value.size for value in model.values()])
    return {name: own.reshape(value.shape)
            for (name, value), own in zip(model.items(), np.split(flat, ends[:-1]))}


def _thresholds(texts: DataFrame, model: ToxicityModel, repeats: list[int]) -> np.ndarray:
    """For each language the middle of the widest cut with the fewest errors, both labels weighing alike."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for some in batched(rows, 256):
            outputs = shared.value.respond(*_joined([part for *_, part in some]))
            yield from ((lang, label, round(output * 1000))
                        for (lang, label, _), output in zip(some, outputs.tolist()))

    outputs = map_rows(texts, {c: F.col(c) for c in ("language", "label", "part")},
                       "language int, label int, output bigint", run)
    # One row for each thousandth and language at most.
    counts = (outputs.groupBy("language", "output").agg(
        F.count_if(F.col("label") == 0).alias("clean"), F.sum("label").alias("toxic")).toArrow().sort_by("output"))
    language, output, clean, toxic = (counts.column(c).to_numpy() for c in ("language", "output", "clean", "toxic"))
    found = np.zeros(len(model.thresholds))
    for i in range(len(found)):
        own = language == i
        if not clean[own].any() or not toxic[own].any():
            continue
        errors = repeats[1] * np.append(0, np.cumsum(toxic[own])) + repeats[0] * np.append(
            np.cumsum(clean[own][::-1])[::-1], 0)
        values = output[own] / 1000
        edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
        widest = np.argmax(np.where(errors == errors.min(), np.diff(edges), 0))
        found[i] = (edges[widest] + edges[widest + 1]) / 2
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, docs_per_group: int = 20_000, rounds: int = 3,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 filters: LanguageFilters | None = None, dims: int = 8, per_width: int = 8,
                 steps: int = 1000, seed: int = 7) -> ToxicityModel:
    """Train on every labelled document; the rarer label's count as often as the others together.

    Held-out documents and rows without a label are never used. Only words that tell the two kinds of texts
    apart are learnt, others stay neutral: they would just mark the texts that they came from.
    ``docs_per_group`` documents train a network together, which bounds the memory of a task.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col).cast("int") != 0).cast("int").alias("label"))
    known = known.where(~held_out(F.col("id")) & F.col("label").isNotNull())
    if known.count() <= LABELS_SENT:  # so that the texts, which are far larger, need not move
        known = F.broadcast(known)
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).join(known, "id")
    filters = filters or fit_filters(docs, id_col=id_col, text_col=text_col)
    seen = count_buckets(texts)
    numbers = telling_words(seen)
    network = new_network(int(numbers.max()), dims, per_width, seed)
    model = ToxicityModel(numbers, network, filters)
    of_label = seen[:, 0].astype(int).tolist()
    if min(of_label) == 0:
        return model
    repeats = [max(1, round(max(of_label) / count)) for count in of_label]
    groups = max(1, round(sum(of_label) / docs_per_group))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare(rows: Iterator[tuple]) -> Iterable[tuple]:
        for some in batched(rows, 64):
            letters, starts = fold([text for *_, text in some])
            features, at = word_features(letters, starts)
            parts = telling_parts(shared.value.numbers[features], at)
            for (label, _), language, part in zip(some, shared.value.language(letters, starts).tolist(), parts):
                yield label, language, part

    prepared = stored(map_rows(texts, {"label": F.col("label"), "text": F.col("text")},
                               "label int, language int, part binary", prepare), "labelled")
    turns = rounds if groups > 1 else 1
    for turn in range(turns):
        network = _train_together(prepared.coalesce(groups), network, repeats, -(-steps // turns), seed + turn)
    model = ToxicityModel(numbers, network, filters)
    model.thresholds = _thresholds(prepared, model, repeats)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score every whole text, from the text alone.

    Returns doc_id, held_out, score (0 to 1, higher is likelier toxic) and predicted
    (1 from a score of 0.5). Null texts are scored as empty ones, repeated rows each
    alike; an empty table gives an empty result. Very long texts are read whole. Other columns are
    ignored, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for some in batched(rows, 64):
            scores = shared.value.score([text for _, _, text in some]).tolist()
            for (doc_id, held, _), score in zip(some, scores):
                yield doc_id, held, score, int(score >= 0.5)

    return map_rows(docs, {"id": F.col(id_col).cast("bigint"),
                           "held": F.coalesce(held_out(F.col(id_col)), F.lit(False)),
                           "text": text_or_empty(text_col)},
                    "doc_id bigint, held_out boolean, score double, predicted int", run)


def keep_clean(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents that score below 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge():
        return lambda texts: (shared.value.score(texts) < 0.5).tolist()

    return keep_rows(docs, text_col, judge)
