"""Join near-duplicate documents by the Jaccard similarity of their shingles.

Two documents link when their sets of word shingles have a similarity of at
least ``percent``. Sorted by any order that all documents share, the first
tokens of two linked sets (their prefixes) must have a token in common.
The join looks for pairs that agree under several such orders:

1. Shingles that many documents use are found first and put last in every
   order, so prefixes hold the rare ones.
2. Documents with equal sets form one class. Prefix tokens of the first order
   bring classes together. Each class is compared with the most central ones it
   meets, which joins large groups of near copies without comparing all pairs.
3. Classes that still are in different groups are candidates if they share enough
   prefix tokens, early enough in both, to reach the needed overlap.
4. The rest must also share enough prefix tokens under two further orders; only
   then are whole sets fetched and compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_rows, stored, text_or_empty
from pluvio.llm.components import components
from pluvio.llm.shingles import mix, shingle_sets


#: Under the further orders linked sets must share one prefix token for so many of their tokens.
FURTHER = 6
#: Bits of the map that marks the texts needed for comparisons (1 MB).
MARKS = 1 << 23


class TokenOrders:
    """Total orders of tokens: by a hash, with the known common tokens last."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        by_token = np.argsort(tokens)
        self.tokens, self.counts = tokens[by_token], counts[by_token].astype(np.uint64)
        self._maybe = np.zeros(1 << 22, bool)
        self._maybe[tokens >> np.uint64(42)] = True

    def common(self, tokens: np.ndarray) -> np.ndarray:
        """How often each token was counted as common; 0 for rare ones."""
        found = np.zeros(len(tokens), np.uint64)
        at = np.flatnonzero(self._maybe[tokens >> np.uint64(42)])
        if len(at):
            place = np.minimum(np.searchsorted(self.tokens, tokens[at]), len(self.tokens) - 1)
            found[at] = np.where(self.tokens[place] == tokens[at], self.counts[place], 0)
        return found

    def prefix(self, tokens: np.ndarray, common: np.ndarray, percent: int, order: int,
               every: int = 50) -> np.ndarray:
        """The first tokens of a set, of which a linked set must share some."""
        keep = prefix_length(len(tokens), percent, every)
        # Counts first, then a hash that differs from order to order.
        key = mix(tokens ^ np.uint64(order)) >> np.uint64(24) | np.minimum(
            common, np.uint64(0xFFFFFF)) << np.uint64(40)
        return tokens[np.argsort(key, kind="stable")[:keep]]


def prefix_length(size: int, percent: int, every: int = 50) -> int:
    """So many first tokens that linked sets share ``1 + size // every`` of them (of the smaller size).

    Linked sets share at least ``percent`` of the larger one. If sets of n and m
    tokens share o, their first n - o + k and m - o + k tokens share k, whatever the order.
    """
    return min(size, size - -(-percent * size // 100) + 1 + size // every)


def set_class(tokens: np.ndarray) -> int:
    """A hash that names the set, the same for all documents with equal sets."""
    return int(mix(mix(tokens).sum(keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def common_tokens(docs: DataFrame, limit: int) -> TokenOrders:
    """Count the shingles that repeat within partitions and keep the commonest.

    Any order gives right results, so neither the counting within partitions nor
    ``limit``, which bounds what is sent to every task, can lose a link.
    """
    def count(rows: Iterator[tuple]) -> Iterable[tuple]:
        # A stretch of documents at a time, so memory doesn't grow with the partition.
        for some in batched(rows, 4096):
            sets = [s for texts in batched([text for text, in some], 128)
                    for s in shingle_sets(list(texts))]
            tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts > 2
            yield from zip(tokens[often].view(np.int64).tolist(), counts[often].tolist())

    counted = (map_rows(docs, {"text": F.col("text")}, "token bigint, uses bigint", count)
               .groupBy("token").agg(F.sum("uses").alias("uses"))
               .orderBy(F.desc("uses"), "token").limit(limit).toPandas())
    return TokenOrders(counted["token"].to_numpy(np.int64).view(np.uint64),
                       counted["uses"].to_numpy(np.int64))


def link_documents(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id",
                   text_col: str = "text", common_limit: int = 500_000) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Returns one row per document: doc_id, n_shingles (size of its set),
    component_id (the smallest doc_id it can reach, itself included), and for
    :func:`keep_first` text_hash and link_group, which tell documents apart that share an id. A
    text with fewer than ``words`` words has its whole sequence as the only shingle.
    Null texts and texts without words have an empty set and link with nothing;
    repeated rows link with each other; rows without an id link with nothing. Very long
    texts are compared whole, an empty table gives an empty result, and other columns are ignored,
    whatever their names. Intermediate tables go to a new folder under the cluster's shared one.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text"))
    orders = docs.sparkSession.sparkContext.broadcast(common_tokens(texts, common_limit))

    def sign(rows: Iterator[tuple]) -> Iterable[tuple]:
        seen: set[int] = set()
        for some in batched(rows, 128):
            for (doc_id, _, text_hash), tokens in zip(some, shingle_sets([t for _, t, _ in some], words)):
                size = len(tokens)
                if not size:
                    yield doc_id, text_hash, 0, None, 0, []
                    continue
                own = set_class(tokens)
                if own in seen:  # the prefix of a class is needed once
                    yield doc_id, text_hash, size, own, 0, []
                    continue
                seen.add(own)
                common = orders.value.common(tokens)
                prefix = orders.value.prefix(tokens, common, percent, 1)
                yield (doc_id, text_hash, size, own, int(1000 * np.mean(common == 0)),
                       prefix.view(np.int64).tolist())

    signed = stored(map_rows(texts, {"id": F.col("id"), "text": F.col("text"), "text_hash": F.xxhash64("text")},
                           "id bigint, text_hash bigint, size int, class bigint, rare int, prefix array<bigint>",
                           sign), "signed")
    named = stored(signed.where("class IS NOT NULL").groupBy("class")
                   .agg(F.min("id").alias("smallest"), F.count("*").alias("copies")), "classes")
    # One row per class and prefix token, for tokens that several classes share.
    rows = (signed.select("class", "size", "rare", F.posexplode("prefix").alias("place", "token")))
    shared = stored(_with_company(rows.repartition("token").sortWithinPartitions("token", "rare", "class")),
                  "shared")

    # Compare each class with the two central classes that it meets most often. This only
    # saves work later, so unlikely pairs can wait.
    met = (shared.where("class <> center").groupBy("class", "center")
           .agg(F.count("*").alias("count"), F.first("size").alias("size"))
           .where("count > size / 20")
           .withColumn("turn", F.row_number().over(
               Window.partitionBy("class").orderBy(F.desc("count"), "center")))
           .where("turn <= 2").select(F.col("class").alias("a"), F.col("center").alias("b")))
    first = stored(_similar(texts, named, met, orders, percent, words), "first")
    groups = stored(components(first), "groups")

    # Then all pairs of classes that are still apart, by their shared prefix tokens.
    apart = (shared.join(groups.select(F.col("node").alias("class"), "component"), "class", "left")
             .select("token", "class", "size", "place",
                     F.coalesce("component", "class").alias("group")))
    mixed = (apart.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low <> high").select("token"))
    apart = stored(apart.join(mixed, "token"), "apart")
    left, right = apart.alias("l"), apart.alias("r")
    # Linked sets share so many tokens, and the first ``turns`` of them stand early in both.
    needed = f"ceil({percent} * (l.size + r.size) / {100 + percent})"
    turns = "(1 + least(l.size, r.size) div 50)"
    pairs = (left.join(right, F.expr(
        f"l.token = r.token AND l.class < r.class AND l.group <> r.group"
        f" AND l.place < l.size - {needed} + {turns} AND r.place < r.size - {needed} + {turns}"))
        .groupBy(F.col("l.class").alias("a"), F.col("r.class").alias("b"))
        .agg(F.count("*").alias("common"), F.first(F.expr(turns)).alias("turns"))
        .where("common >= turns").select("a", "b"))
    second = stored(_similar(texts, named, pairs, orders, percent, words), "second")

    linked = components(first.union(second))
    named = (named.join(linked.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    ids = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_class = stored(named.join(ids, "component").select("class", "component_id", "component", "copies"), "named")

    # Fewer than 1,000 classes can each have over a thousandth of all rows. These go to every task,
    # so that no task has to take all copies of one text. Texts without a class meet nothing.
    most = signed.count() / 1000
    large = F.broadcast(by_class.where(F.col("copies") > most))
    others = signed.where("class IS NOT NULL").join(large, "class", "left_anti")
    told = (signed.join(large, "class")
            .unionByName(others.join(by_class.where(F.col("copies") <= most), "class"))
            .unionByName(signed.where("class IS NULL"), allowMissingColumns=True))
    return told.select(F.col("id").alias("doc_id"), F.col("size").cast("bigint").alias("n_shingles"),
                       F.coalesce("component_id", "id").alias("component_id"),
                       "text_hash", F.col("component").alias("link_group"))


def _with_company(rows: DataFrame) -> DataFrame:
    """Of rows sorted by token, those whose token has several classes.

    Adds ``center``: the first class of the token, which has the fewest rare tokens. Only
    the token's first row is held back, so a token may have any number of rows.
    """
    def run(sorted_rows: Iterator[tuple]) -> Iterable[tuple]:
        held = last = center = None
        for row in sorted_rows:
            token, own = row[0], row[1]
            if token != last:
                held, last, center, before = row, token, own, own
            elif own != before:
                if held:
                    yield *held, center
                    held = None
                before = own
                yield *row, center

    names = ("token", "class", "size", "place")
    return map_rows(rows, {n: F.col(n) for n in names},
                    "token bigint, class bigint, size int, place int, center bigint", run, 65_536)


def _similar(texts: DataFrame, named: DataFrame, pairs: DataFrame, orders, percent: int,
             words: int) -> DataFrame:
    """Those of the class pairs (a, b) whose whole sets are similar enough.

    The prefixes of two further orders are fetched first, and whole sets only for pairs that pass both.
    """
    def prefixes(tokens: np.ndarray) -> tuple:
        common = orders.value.common(tokens)
        return len(tokens), *(orders.value.prefix(tokens, common, percent, order, FURTHER).astype(np.uint32)
                              .view(np.int32).tolist() for order in (2, 3))

    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "pairs")
    small = _of_classes(texts, named, pairs, words, "size int, second array<int>, third array<int>", prefixes)
    enough = F.expr(f"1 + least(a_size, b_size) div {FURTHER}")
    pairs = stored(_both(pairs, small).where((_shared("second") >= enough) & (_shared("third") >= enough))
                   .select("a", "b"), "pairs")
    whole = _of_classes(texts, named, pairs, words, "tokens array<bigint>",
                        lambda tokens: (tokens.view(np.int64).tolist(),))
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    either = F.size("a_tokens") + F.size("b_tokens") - both
    return _both(pairs, whole).where(100 * both >= percent * either).select("a", "b")


def _shared(order: str) -> Column:
    """At most how many prefix tokens two classes share. Tokens cut to equal numbers are counted back in."""
    a, b = F.col(f"a_{order}"), F.col(f"b_{order}")
    return F.size(F.array_intersect(a, b)) + F.size(a) - F.size(F.array_distinct(a))


def _both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with the columns of both classes, named a_ and b_."""
    for side in ("a", "b"):
        own = sets.select(*(F.col(c).alias(side if c == "class" else f"{side}_{c}") for c in sets.columns))
        pairs = pairs.join(own, side)
    return pairs


def _of_classes(texts: DataFrame, named: DataFrame, pairs: DataFrame, words: int, schema: str, work) -> DataFrame:
    """One row for each class in ``pairs``: ``class``, and what ``work`` makes of its tokens."""
    wanted = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    marks = _marks(named.join(wanted, "class").select(F.col("smallest").alias("id")))

    def expand(rows: Iterator[tuple]) -> Iterable[tuple]:
        marked = (text for text, slot in rows if marks[slot >> 6] >> np.uint64(slot & 63) & np.uint64(1))
        seen: set[int] = set()
        for some in batched(marked, 128):
            for tokens in shingle_sets(list(some), words):
                if len(tokens) and (own := set_class(tokens)) not in seen:
                    seen.add(own)
                    yield own, *work(tokens)

    sets = map_rows(texts, {"text": F.col("text"), "slot": _slot(F.col("id"))}, f"class bigint, {schema}",
                    expand, 512).join(wanted, "class", "left_semi")
    # Copies share marked slots by chance; each class is compared once. The rows stay dealt by class, so
    # that both sides of a comparison can use them without moving them again.
    return sets.dropDuplicates(["class"])


def keep_first(docs: DataFrame, linked: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of ``linked`` (from :func:`link_documents`).

    The document with the smallest id stays; of rows that repeat an id and its text, one stays.
    Different texts under one id are different documents. Rows without an id are all kept.
    """
    linked = stored(linked.where("doc_id IS NOT NULL")
                    .select("doc_id", "text_hash", "component_id", "link_group"), "linked")
    copies = linked.where("doc_id <> component_id").select("doc_id", "text_hash")
    repeated = linked.groupBy("doc_id", "text_hash").count().where("count > 1")
    # Linked texts that share their group's smallest id: all but one are copies too.
    firsts = linked.where("doc_id = component_id AND link_group IS NOT NULL")
    least = firsts.groupBy("link_group").agg(F.min("text_hash").alias("least"), F.max("text_hash").alias("most"))
    clashing = (firsts.join(least.where("least <> most"), "link_group").where("text_hash <> least")
                .select("doc_id", "text_hash"))
    copies = stored(copies.union(clashing).distinct()
                    .select(F.col("doc_id").alias("copy"), F.col("text_hash").alias("copy_hash")), "copies")
    # Rows without a mark are no copies: their texts stay where they are, and only the others meet the list.
    marks = _marks(copies.select(F.col("copy").alias("id")))

    @F.pandas_udf("boolean")
    def marked(slot: pd.Series) -> pd.Series:
        at = slot.to_numpy(np.int64)
        return pd.Series(marks[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1) > 0)

    perhaps = marked(_slot(F.col(id_col).cast("bigint")))
    text_hash = F.xxhash64(text_or_empty(text_col))
    left = docs.where(~perhaps).unionByName(docs.where(perhaps).join(
        copies, (docs[id_col] == copies["copy"]) & (text_hash == copies["copy_hash"]), "left_anti"))
    if repeated.isEmpty():
        return left
    return (left.where(F.col(id_col).isNotNull()).dropDuplicates([id_col, text_col])
            .unionByName(left.where(F.col(id_col).isNull())))


def _slot(doc_id: Column) -> Column:
    return F.coalesce(F.pmod(F.xxhash64(doc_id), F.lit(MARKS)), F.lit(0))


def _marks(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the slots of all ids set.

    Tasks use it to pass over most other texts without a shuffle. A text that shares
    a slot is worked out for nothing, but no wanted one is missed.
    """
    words = (ids.select(_slot(F.col("id")).alias("slot"))
             .groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas())
    marks = np.zeros(MARKS >> 6, np.uint64)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return marks
