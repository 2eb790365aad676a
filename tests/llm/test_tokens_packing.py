"""Token files and packing: exact round trips and brute-force comparisons."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from frostline.llm import packing, token_store
from frostline.llm.queries import word_tokenizer
from frostline.llm.tokens import word_encoder

from .rows import ODD_TEXTS, SCHEMA, odd_documents


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(word_tokenizer())


def direct_ids(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


@given(st.text(max_size=60) | st.text(alphabet="ab'ts<|>?. \né1_Σ", max_size=60))
def test_word_by_word_ids_equal_those_of_the_whole_text(text):
    encoder = word_encoder(word_tokenizer())
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("width", [1, 3, 8, 13, 16, 17, 32])
def test_packed_ids_come_back(width):
    ids = np.array(random.Random(width).choices(range(2**width), k=1000), "<u4")
    data = token_store.pack(ids, width)
    assert len(data) == -(-1000 * width // 8)
    assert token_store.unpack(data, width, 1000).tolist() == ids.tolist()


def test_shard_gives_random_access(tmp_path):
    ids = np.arange(20_000, dtype="<u4") % 1000
    writer = token_store.ShardWriter(f"{tmp_path}/x.tokens", 10)
    for at in range(0, 20_000, 1234):
        writer.add(at if at else None, ids[at:at + 1234])
    writer.close()
    reader = token_store.ShardReader(f"{tmp_path}/x.tokens")
    for a, b in [(0, 1), (4095, 4097), (5, 5), (8192, 20_000), (19_999, 20_000)]:
        assert reader.ids(a, b).tolist() == ids[a:b].tolist()
    assert [d for d, _, _ in reader.documents(3)][:2] == [None, 1234]


def test_store_keeps_every_document_in_order(spark, reference):
    rows = odd_documents()
    shards = token_store.write_store(spark.createDataFrame(rows, SCHEMA).repartition(5), word_tokenizer(), 2)
    found = sorted(token_store.read_store(spark, shards).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    at, texts = 0, defaultdict(list)
    for r in found:
        assert r["start"] == at
        at += len(r["tokens"]) // 4
        texts[r["doc_id"]].append(bytes(r["tokens"]))
    for doc_id, text, *_ in rows:
        assert np.array([*direct_ids(reference, text), 2], "<u4").tobytes() in texts[doc_id]


def test_empty_table_gives_an_empty_store(spark):
    shards = token_store.write_store(spark.createDataFrame([], SCHEMA), word_tokenizer(), 2)
    assert token_store.read_store(spark, shards).count() == 0


def check_packing(pieces, capacity):
    """No gap, no overlap, nothing above the capacity; returns the number of sequences."""
    sequences = defaultdict(list)
    for sequence, offset, length in pieces:
        sequences[sequence].append((offset, length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40), max_size=30))
def test_plan_is_best_fit(counts):
    rows = []
    for length, first, end, each, sequence, offset in packing.plan_best_fit(counts, 50):
        rows += [(length, r, sequence + (r - first) // each, offset + (r - first) % each * length) for r in range(first, end)]
    assert sorted(r[:2] for r in rows) == sorted((n, r) for n, c in counts.items() for r in range(c))
    room = []  # one document after another
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 50) - length)
    assert check_packing([(s, o, n) for n, _, s, o in rows], 50) == len(room)


def test_packed_documents_hold_their_tokens(spark, reference):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    packed = packing.place_pieces(packing.token_pieces(docs, word_tokenizer(), 64, 1), 64).collect()
    check_packing([(r["sequence_id"], r["offset"], r["length"]) for r in packed], 64)
    assert all(len(r["tokens"]) == 4 * r["length"] for r in packed)
    found = sorted((r["doc_id"] or -1, r["piece"], r["start"], zlib.crc32(r["tokens"])) for r in packed)
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*direct_ids(reference, text), 1], "<u4")
        expected += [(doc_id or -1, k, 64 * k, zlib.crc32(ids[64 * k:64 * k + 64].tobytes())) for k in range(-(-len(ids) // 64))]
    assert found == sorted(expected)
    assert packing.place_pieces(packing.token_pieces(docs.limit(0), word_tokenizer(), 64, 1), 64).count() == 0
    assert os.path.basename(word_tokenizer()) and ODD_TEXTS
