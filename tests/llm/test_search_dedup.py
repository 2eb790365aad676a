"""Dedup, search, archives and the quality network against brute force, round trips and held-out accuracy."""

import base64
import hashlib
import math
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from frostline.llm import near_duplicates, quality_model, queries, substring_dedup, vector_search, warc
from frostline.llm.shingles import shingle_sets
from frostline.llm.suffix_array import common_prefix_reaches, suffix_array

from .rows import SCHEMA, odd_documents

DOCS = "doc_id long, text string"


@given(st.text(alphabet="abc", min_size=1, max_size=80))
def test_suffixes_are_in_order(text):
    data = np.frombuffer(text.encode(), np.uint8)
    order = suffix_array(data, 100)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    order = order[order <= len(text) - 9]
    shared = [text[a:a + 9] == text[b:b + 9] for a, b in zip(order, order[1:])]
    assert common_prefix_reaches(data, order, 9).tolist() == shared


def plain_cut(docs, length=50):
    """Remaining bytes of each document; strings are judged on the input."""
    seen, out = set(), []
    for doc_id in sorted({d for d, _ in docs}, key=lambda d: (d is not None, d)):
        fresh = set()
        for text in (t for d, t in docs if d == doc_id):
            data = (text or "").encode()
            starts = range(len(data) - length + 1)
            gone = {i + k for i in starts if data[i:i + length] in seen for k in range(length)}
            out.append((doc_id, len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(bytes(b for i, b in enumerate(data) if i not in gone)).hexdigest()))
            fresh.update(data[i:i + length] for i in starts)
        seen |= fresh
    return Counter(out)


def test_repeated_bytes_go(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 4000)
    rng = random.Random(1)
    passages = ["".join(rng.choices("ab é", k=rng.randint(40, 160))) for _ in range(12)]
    docs = [(i, "".join(rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh ", k=70)) for _ in range(rng.randint(0, 6)))) for i in range(60)]
    docs += [(60, "x" * 300), (61, "x" * 120), (62, "ab" * 100), (63, "ba" * 60)] + [r[:2] for r in odd_documents()]
    cut = substring_dedup.drop_repeated_bytes(spark.createDataFrame(docs, DOCS).repartition(3))
    assert Counter(map(tuple, substring_dedup.removal_summary(cut).collect())) == plain_cut(docs)
    assert substring_dedup.drop_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_groups(docs, size, percent):
    sets = []
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        sets.append(frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) or frozenset([tuple(words)] if words else []))
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    ids = {}
    for i, (doc_id, _) in enumerate(docs):
        ids.setdefault(find(i), []).append(doc_id)
    return Counter((d, len(s), min(ids[find(i)]), min(ids[find(i)]) == d) for i, ((d, _), s) in enumerate(zip(docs, sets)))


def test_near_duplicates_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", 4)  # so that the dense group exceeds what the forest compares
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]

    def changed(base, n):
        copy = list(base)
        for _ in range(n):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        return " ".join(copy)

    bases = [rng.choices(words, k=rng.randint(30, 120)) for _ in range(25)]
    texts = [changed(b, rng.randint(0, 3)) for b in bases for _ in range(3)] + [changed(bases[0] * 2, rng.randint(0, 8)) for _ in range(60)]
    texts += ["The End", "the  end", "", None, " \n", "A b c d", "a B c d", "a b c", "x"] + [changed(bases[1], 0)] * 20
    docs = list(enumerate(texts))
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, DOCS).repartition(3), shingle_words=4)
    assert Counter(map(tuple, found.collect())) == plain_groups(docs, 4, 80)
    odd = near_duplicates.near_duplicates(spark.createDataFrame(odd_documents(), SCHEMA))
    assert odd.count() == len(odd_documents())
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_single_link_joins_two_crowded_groups(spark):
    rng = random.Random(25)  # in no order of the forest the linked texts' own variants leave room for the other group
    x = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    y = x[:179] + [f"v{rng.randrange(10**6)}" for _ in range(21)]

    def changed(base, at):
        return " ".join(base[:at] + [f"u{rng.randrange(10**6)}"] + base[at + 1:])

    texts = [" ".join(x), " ".join(y)] + [changed(x, 4 + 2 * i) for i in range(40)] + [changed(y, 5 + 2 * i) for i in range(60)]
    assert len({row[2] for row in plain_groups(list(enumerate(texts[2:])), 4, 80)}) == 2
    docs = list(enumerate(texts))
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, DOCS), shingle_words=4)
    assert Counter(map(tuple, found.collect())) == plain_groups(docs, 4, 80)


def test_one_row_of_each_group_stays(spark, tmp_path):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(5, one), (None, one), (None, "unique, no id"), (None, None), (7, two), (7, two + " end"), (7, "unique, used id"), (None, three), (None, three), (9, "x"), (3, one)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(str(tmp_path / "docs"))
    left = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    found = Counter((d, (t or "").removesuffix(" end")) for d, t in left.collect())
    assert found == Counter([(3, one), (None, "unique, no id"), (None, ""), (7, two), (7, "unique, used id"), (None, three), (9, "x")])


def test_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "GROUP_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERIES_PER_TASK", 3)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(6)], "x") for i in range(400)]
    rows += [(400, None, "x"), (401, [1.0, None], "x"), (402, [math.nan], "x"), (403, [math.inf], "x"), (450, [], "x"), (404, [1.0], None), (None, [1.0], None)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string"), F.col("vec_id") % 50 == 0)
    whole = {i: [math.floor(256 * np.float32(x)) for x in v] for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 5000 + "\r\n\r\n"), (5, "u", "x"), (5, "u", "x"), (None, "u", "<p>é</p>")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), str(tmp_path / "w"))
    records = warc.read_archives(spark, str(tmp_path / "w"))
    found = Counter((warc_id(r["record_id"]), r["record_type"], warc_id(r["refers_to"]), r["payload_bytes"], r["payload_digest"], None if r["payload"] is None else bytes(r["payload"])) for r in records.collect())
    expected = Counter()
    for page, _, html in pages:
        data = (html or "").encode()
        first = min(p for p, _, h in pages if p is not None and (h or "") == (html or ""))
        again = page != first
        expected[(page, "revisit" if again else "response", first if again else None, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), None if again else data)] += 1
    assert found == expected
    revisits = records.where("record_type = 'revisit'").select("record_id")
    assert revisits.count() == 3
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_a_damaged_payload_shows(spark, tmp_path, monkeypatch):
    write = warc.write_archives

    def damage(pages, folder):
        write(pages, folder)
        for file in Path(folder.removeprefix("file:")).glob("*.warc"):
            file.write_bytes(file.read_bytes().replace(b"whole", b"wh\0le"))  # damaged on purpose for the test

    monkeypatch.setattr(warc, "write_archives", damage)
    spark.createDataFrame([(1, "u", "whole"), (2, "u", "other")], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in queries.web_archives(spark, str(tmp_path)).collect()}
    assert found == {i: (5, base64.b32encode(hashlib.sha1(data).digest()).decode()) for i, data in ((1, b"wh\0le"), (2, b"other"))}


def warc_id(text):
    return int(text.rsplit(":", 1)[1]) if text and not text.endswith(":") else None


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_the_text(size):
    text = "".join(random.Random(size).choices("abcdef", k=size))
    chunks = quality_model.chunks_of(text)
    covered = b"".join(bytes(c[:quality_model.STEP]) for c in chunks[:-1]) + bytes(chunks[-1])
    assert covered.rstrip(b"\0") == text.encode()


def test_network_tells_noise_from_prose(spark):
    rng = random.Random(6)
    prose = ["the", "house", "of", "river", "and", "stone", "light", "walked"]
    docs = [(i, " ".join(rng.choice(prose) + ("" if i % 4 else rng.choice(["###", "$$$", "%%%"])) for _ in range(rng.randint(5, 300))), int(i % 4 > 0)) for i in range(500)]
    table = spark.createDataFrame([(i, t, 0.5) for i, t, _ in docs], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in docs] + [(None, None)], "doc_id long, quality int")
    scored = quality_model.score_quality(table, quality_model.train_on(table, labels)).withColumn("held_out", quality_model.held_out()).collect()
    held = [(r["score"] >= 0.3) == bool(docs[r["doc_id"]][2]) for r in scored if r["held_out"]]
    assert len(held) > 60 and sum(held) / len(held) > 0.95
    odd = quality_model.score_quality(spark.createDataFrame(odd_documents(), SCHEMA), quality_model.train_on(table, labels.limit(0)))
    assert all(0 <= r["score"] <= 1 for r in odd.collect())


def test_pipeline_keeps_all_documents_without_labels(spark, small_dir, tmp_path):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    spark.read.parquet(f"{small_dir}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_training_reads_every_chunk_of_a_long_text():
    # The only sign of a bad text is one line somewhere in it.
    rng = random.Random(3)
    def text(bad):
        lines = [" ".join(rng.choices(["river", "stone", "light", "house"], k=30)) for _ in range(40)]
        return "\n".join(lines[:(at := rng.randrange(40))] + (["#$% ~~ #$% ~~ " * 12] if bad else []) + lines[at:])
    labels = [i % 2 for i in range(400)]
    network = quality_model.QualityNetwork().fit([text(not y) for y in labels], labels)
    scores = network.score([text(not y) for y in labels[:100]])
    assert network.trained and sum((s >= 0.5) == y for s, y in zip(scores, labels)) >= 95


def test_scoring_and_shingling_long_texts_takes_little_memory():
    def peak_mb(work):
        tracemalloc.start()
        try:
            work()
            return tracemalloc.get_traced_memory()[1] / 1e6
        finally:
            tracemalloc.stop()

    texts = [" ".join(f"w{i}x{k}" for k in range(6000)) for i in range(60)]
    assert peak_mb(lambda: quality_model.QualityNetwork().score(texts)) < 12
    assert peak_mb(lambda: sum(len(s) for s in shingle_sets(texts, 5))) < 20
    assert peak_mb(lambda: near_duplicates.signature(np.arange(20_000, dtype=np.uint64))) < 5
