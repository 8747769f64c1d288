"""Packing, counting, encoding and storing tokens, against the libraries themselves."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pluvio.llm import bpe_codec, packing, token_counts, token_store
from pluvio.llm.token_store import WaveletMatrix

# Texts made up for the tests: odd spacing, signs, several scripts, special strings, no spaces.
TEXTS = ["The ship's crew don't sleep,  they watch.\n\nA new   day \n starts", None, "", " ", "\n x",
         "Grüße aus Köln — 12345 km!", "漢字かな交じり文です。", "ab<|endoftext|> c<|endoftext|>", "x" * 9000,
         "word " * 3000, "tab\tand\x01mark \x01 here", "same text", "same text", "é́'s 'll've we'd"]
SCHEMA = "doc_id bigint, text string, n_tokens string, start string"


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(name, text):
    return Tokenizer.from_file(_file(name)).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra", None) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_keeps_every_id_once_and_fills_windows(docs):
    path = _file("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, end_id=2, window=256).collect()
    used = {}
    for row in rows:
        ids = [*_ids("word_bpe_49k.json", TEXTS[row.doc_id]), 2]
        assert row.doc_tokens == len(ids)
        assert row.ids_crc32 == _crc(ids[row.start:row.start + row.length])
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.start, r.length) for r in rows if r.doc_id == i)
        assert sum(n for _, n in pieces) == len(_ids("word_bpe_49k.json", text)) + 1
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256


def test_best_fit_takes_the_tightest_window():
    placed = packing.best_fit_decreasing([6, 5, 4, 3, 2], 10)
    assert placed == [(0, 0), (1, 0), (0, 6), (1, 5), (1, 8)]
    random = np.random.default_rng(1)
    lengths = random.integers(1, 65, 500).tolist()
    rooms, windows = packing.OpenWindows(64), []
    for length in lengths:  # against a search through all open windows
        fits = [room for room in windows if room >= length]
        found = rooms.take(length)
        assert (found and found[0]) == (min(fits) if fits else None)
        if found:
            windows.remove(found[0])
        rooms.add(64 - length, 0)
        windows.append(64 - length)


def test_counts_equal_the_tokenizer(docs):
    for row in token_counts.count_tokens(docs, _file("byte_bpe_50k.json"), limit=100).collect():
        tokens = len(_ids("byte_bpe_50k.json", TEXTS[row.doc_id]))
        assert (row.n_tokens, row.over_limit) == (tokens, tokens > 100)
        assert row.n_bytes == len((TEXTS[row.doc_id] or "").encode())


def test_state_maps_of_long_words_compose():
    with open(_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read())
    machine = counter._transducer
    random = np.random.default_rng(2)
    for letters in ("a", "ab", "etaoinshr"):
        word = "".join(random.choice(list(letters), 700)).encode()
        assert machine.count(word, chunk=16) == machine.run(machine.START, word)[1]


def test_few_remembered_states_give_the_same_counts():
    with open(_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    small = token_counts.TokenCounter(spec, max_pieces=5, max_states=50)
    random = np.random.default_rng(8)
    letters = list("etaoinshrdlu漢字é")
    texts = [t for t in TEXTS if t] + ["".join(random.choice(letters, 90_000)), "".join(random.choice(letters, 300))]
    assert [small.count(t) for t in texts] == [len(_ids("byte_bpe_50k.json", t)) for t in texts]
    assert len(small._transducer._states) < 90_000 and max(map(len, small._later)) <= 64


def test_codec_round_trip(docs):
    ranks = bpe_codec.read_ranks(_file("byte_bpe_multi_50k.tiktoken"))
    import tiktoken
    library = tiktoken.Encoding("test", pat_str=bpe_codec.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    digests = {r.doc_id: r for r in bpe_codec.encode_documents(
        docs, _file("byte_bpe_multi_50k.tiktoken"), digest=True).collect()}
    for row in bpe_codec.encode_documents(docs, _file("byte_bpe_multi_50k.tiktoken")).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()
        joined = ",".join(map(str, row.ids)).encode()
        assert digests[row.doc_id].ids_sha256 == hashlib.sha256(joined).hexdigest()
    text = "one  two\n three " * 4000
    assert "".join(bpe_codec.safe_stretches(text)) == text
    assert bpe_codec.BytePairCodec(ranks).encode(text) == library.encode_ordinary(text)


def test_stored_tokens_come_back_in_order(spark, docs, tmp_path):
    token_store.write_tokens(docs, str(tmp_path / "s"), _file("byte_bpe_50k.json"), shard_tokens=500)
    rows = token_store.read_tokens(spark, str(tmp_path / "s"), str(tmp_path / "o")).collect()
    start = 0
    for row in sorted(rows, key=lambda r: r.doc_id):
        ids = [*_ids("byte_bpe_50k.json", TEXTS[row.doc_id]), 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), _crc(ids))
        start += len(ids)
    assert len(rows) == len(TEXTS)


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(3).integers(0, 40, 3000)
    matrix = WaveletMatrix.build(ids)
    assert matrix.decode().tolist() == ids.tolist()
    for at in (0, 511, 512, 1777, 2999):
        assert matrix.access(at) == ids[at]
        assert matrix.rank(7, at) == (ids[:at] == 7).sum()
    where = np.flatnonzero(ids == 7).tolist()
    assert [matrix.select(7, n) for n in range(len(where))] == where
    assert matrix.select(7, len(where)) == -1 and matrix.rank(1000, 3000) == 0


def test_empty_tables(spark, no_docs, tmp_path):
    assert packing.pack_documents(no_docs, _file("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(no_docs, _file("byte_bpe_50k.json")).count() == 0
    assert bpe_codec.encode_documents(no_docs, _file("byte_bpe_multi_50k.tiktoken")).count() == 0
    token_store.write_tokens(no_docs, str(tmp_path / "s"), _file("byte_bpe_50k.json"))
    assert token_store.read_tokens(spark, str(tmp_path / "s"), str(tmp_path / "o")).count() == 0
