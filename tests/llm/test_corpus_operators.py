"""Exact copies, vector clusters and aligned tokens against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pluvio.llm import alignment, arrow, centroids, exact_dedup

SCHEMA = "doc_id bigint, text string, id string, digest string, block string, row string"


def _docs(spark, rows):
    """Documents with extra columns, named like some that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "x", "x", None) for i, t in rows], SCHEMA)


def test_perfect_hash_numbers_every_digest():
    random = np.random.default_rng(1)
    digests = random.integers(0, 1 << 63, (5000, 4)).astype(np.uint64)
    found = exact_dedup.PerfectHash.build(digests)
    assert sorted(found.numbers(digests).tolist()) == list(range(5000))
    others = found.numbers(random.integers(0, 1 << 63, (5000, 4)).astype(np.uint64))
    assert others.min() >= -1 and others.max() < 5000


@pytest.mark.parametrize("keys_per_shard", [3, 100_000])
def test_copies_equal_brute_force(spark, keys_per_shard):
    texts = [None, "", " ", "a", "A", "a ", "é", "é", "long " * 50_000, "long " * 50_000 + "."]
    random = np.random.default_rng(2)
    rows = [(i, texts[int(n)]) for i, n in enumerate(random.integers(0, 10, 80))]
    rows += [(i, f"only here {i}") for i in range(100, 130)] + [(i, "very common") for i in range(200, 2000)]
    got = exact_dedup.find_copies(_docs(spark, rows), keys_per_shard=keys_per_shard).collect()
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    want = {(i, max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest())
            for text, same in groups.items() for i in same}
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_repeated_rows_and_null_ids_keep_one(spark):
    rows = [(7, "twice"), (7, "twice"), (3, "twice"), (None, "lone"), (None, "lone"), (None, "alone"), (5, "five")]
    got = exact_dedup.find_copies(_docs(spark, rows)).collect()
    kept = Counter((r.doc_id, r.keep_id, r.group_size) for r in got if r.kept)
    assert kept == {(7, 7, 3): 1, (None, None, 2): 1, (None, None, 1): 1, (5, 5, 1): 1} and len(got) == 7
    assert exact_dedup.find_copies(_docs(spark, rows).where("false")).count() == 0


def _clusters(vectors, k, rounds, scale):
    """Plain clustering with Python's whole numbers."""
    kept = {i: [int(np.floor(scale * x)) for x in v] for i, v in vectors}
    drawn = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centres = [kept[i] for i in drawn]

    def assign():
        apart = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for i, v in kept.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in apart.items()}

    for _ in range(rounds):
        told = assign()
        for c in range(len(centres)):
            if own := [kept[i] for i in kept if told[i][0] == c]:
                centres[c] = [sum(column) // len(own) for column in zip(*own)]
    told = assign()
    total = Counter()
    for cluster, distance in told.values():
        total[cluster] += distance
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {(i, c, d, total[c], total.total(), names[c]) for i, (c, d) in told.items()}


@pytest.mark.parametrize("rows,k,scale", [(400, 7, 64), (400, 7, 100_000), (3, 7, 64)])
def test_clusters_equal_brute_force(spark, rows, k, scale):
    random = np.random.default_rng(3)
    vectors = [(i, random.normal(size=5).tolist()) for i in range(rows)]
    vectors += [(1000 + i, vectors[i][1]) for i in range(3)]  # ties
    odd = [(2000, None), (2001, [1.0] * 4), (2002, [1.0, None, 1.0, 1.0, 1.0]), (2003, [float("nan")] * 5),
           (2004, [float("inf")] * 5), (2005, []), (None, [1.0] * 5)]
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in vectors + odd],
                                  "vec_id bigint, embedding array<double>, cluster string, id int")
    got = centroids.cluster_vectors(table, k=k, rounds=3, dims=5, scale=scale, block_rows=50).collect()
    assert len(got) == len(vectors) and {tuple(r) for r in got} == _clusters(vectors, k, 3, scale)
    assert centroids.cluster_vectors(table.where("false"), k=k, dims=5).count() == 0
    with pytest.raises(Exception, match="too large to cluster exactly"):
        centroids.cluster_vectors(table, k=k, dims=5, scale=1 << 40).collect()


TEXTS = [None, "", " ", "  two  spaces ", "Hello, world! It's 12345 o'clock", "\n\nlines\n and\ttabs \r\n", "▁not a space",
         "<|endoftext|> and <s> <0x41>", "naïve café, добрый день, 你好世界 🙂\u0000", "x" * 3000, "word " * 3000,
         "你好" * 500, "a b　c  d", "Hello, world! It's 12345 o'clock", "trailing\n", " \nfirst line"]


def _aligned(texts):
    """Whole texts encoded at once, with links found by comparing all byte ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment.byte_letters()
    rows, uses = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
                   else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            rows.append(([], [], [], ""))
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
        links, groups, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            to, at = a_ends.index(end) + 1, b_ends.index(end) + 1
            links.append((a[to - 1], b[at - 1]))
            groups.append(",".join(map(str, a[i:to])) + "|" + ",".join(map(str, b[j:at])))
            i, j = to, at
        uses.update(links)
        rows.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = Counter()
    for (_, b), n in uses.items():
        most[b] = max(most[b], n)
    return [(len(a), len(b), len(links), len(links), sum(uses[x] == most[x[1]] for x in links),
             sum(uses[x] for x in links), digest) for a, b, links, digest in rows]


@pytest.mark.parametrize("block_links", [1 << 20, 50])
def test_aligned_tokens_equal_whole_texts(spark, monkeypatch, block_links):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", block_links)
    random = np.random.default_rng(4)
    signs = list("ab cde  \n\t.,'é中<>▁0") + ["the ", " of", "ing"]
    texts = TEXTS + ["".join(random.choice(signs, 60)) for _ in range(200)]
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    docs = _docs(spark, enumerate(texts))
    got = sorted(alignment.align_documents(docs, *paths).collect())
    assert [tuple(r)[1:] for r in got] == _aligned(texts)
    assert alignment.align_documents(docs.where("false"), *paths).count() == 0


@pytest.mark.parametrize("start", [lambda docs: arrow.map_rows(docs, {"text": docs.text}, "text string", iter),
                                   lambda docs: arrow.keep_rows(docs, "text", lambda: lambda texts: [True] * len(texts))])
def test_tasks_hold_few_texts_at_once(spark, start):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id", "'some text' AS text")
    assert start(docs).count() == 3000

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.num_rows]})

    found = [r[0] for r in docs.mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) == 3000 and max(found) <= arrow.ROWS_AT_ONCE
