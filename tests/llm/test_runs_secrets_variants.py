"""Periodic runs, secrets and spelling variants against plain versions of the same rules."""

import base64
import random

import numpy as np
import pytest

from frostline.llm import periodic_runs, secret_scan, spelling_variants
from frostline.llm.periodic_runs import PRIME, find_runs, inverse_transform, transform
from tests.llm.rows import SCHEMA, odd_documents


def plain_runs(words: list, min_length: int = 24) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_length, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def test_transform_multiplies_polynomials():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, PRIME, (2, 3, 16), dtype=np.uint64)
    got = inverse_transform(transform(a) * transform(b) % PRIME)
    for i in range(3):
        expected = [sum(int(a[i, j]) * int(b[i, (k - j) % 16]) for j in range(16)) % PRIME for k in range(16)]
        assert got[i].tolist() == expected


@pytest.mark.parametrize("min_length", [3, 10, 24])
def test_runs_equal_a_search_of_all_periods(min_length):
    rng = random.Random(min_length)
    for _ in range(300):
        letters, n, words = rng.choice([1, 2, 3, 5]), rng.choice([0, 5, 60, 300]), []
        while len(words) < n:
            part = [rng.randint(1, letters) for _ in range(rng.randint(1, 40))]
            words += (part * rng.choice([1, 3, 5]))[:rng.randint(1, 150)]
        assert find_runs(np.array(words[:n], np.int64), min_length) == plain_runs(words[:n], min_length)


def test_collapsed_texts_keep_one_period(spark):
    loops = ["start " + "a b c " * 20 + "end", "x " * 30, "x " * 20, "p q\n" * 12 + "p"]
    rows = [*odd_documents(), *((1000 + i, t, None, None, None, None, None, None) for i, t in enumerate(loops))]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(rows) and set(got[0].asDict()) == {*docs.columns, "runs", "collapsed"}
    for row in got:
        words = (row["text"] or "").encode().split()
        runs = plain_runs(words)
        dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    by_id = {r["doc_id"]: r for r in periodic_runs.run_summary(periodic_runs.collapse_runs(docs, ["doc_id"])).collect()}
    assert by_id[1000][1:6] == (1, 1, 60, 3, 20000)
    assert by_id[1001]["exponent_milli"] == 30000 and by_id[1002][1:6] == (0, None, None, None, None)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_strongest_run_prefers_exact_ratio_then_place(spark):
    row = spark.sql("""SELECT array(named_struct('start', 0L, 'length', 25L, 'period', 8L), named_struct('start', 9L, 'length', 28L, 'period', 8L),
                                    named_struct('start', 20L, 'length', 49L, 'period', 14L)) AS runs""")
    assert tuple(row.select(periodic_runs.strongest_run(row["runs"]).alias("r")).first()["r"]) == (9, 28, 8)


# All strings below are made up for the test.
def made_up_strings(rng: random.Random, n: int) -> list[tuple[str, int]]:
    parts = "get set user name file path index value count server client total number request handler update string".split()
    secret = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(n)]
    return [*((s, 1) for s in secret), *((rng.choice("_-/").join(rng.choices(parts, k=5)), 0) for _ in range(n))]


def test_models_tell_held_out_secrets_from_identifiers(spark):
    learned = spark.createDataFrame([*made_up_strings(random.Random(1), 500), (None, 1), ("neither", None), ("x\ny", 0)], "text string, secret int")
    ratios = secret_scan.log_ratios(secret_scan.count_labelled(learned))
    texts = made_up_strings(random.Random(2), 300)
    docs = spark.createDataFrame([(i, f"see {t}, please") for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["secrets"] for r in secret_scan.find_secrets(docs, ratios).collect()}
    right = sum(bool(found[i]) == bool(secret) for i, (_, secret) in enumerate(texts))
    assert right >= 0.98 * len(texts)
    caught = next(i for i, (_, secret) in enumerate(texts) if secret and found[i])
    assert tuple(found[caught][0]) == ("random", 4, 4 + len(texts[caught][0].split("=")[0]) + texts[caught][0].count("="))


def test_patterns_find_places_in_code_points(spark):
    texts = {
        1: 'é😀 Token = "abcdefghijkl" and api-key: 1234567890123', 2: "password: short then secret=AAAABBBBCCCC.",
        3: "AKIAABCDEFGHIJKLMN AKIAABC 0123456789abcdef 0123456789abcde", 4: "ſecret=abcdefghijklmnop", 5: None, 6: "",
        7: "token: token: abcdefghijklmnop",  # the first match takes the second name as a short value
    }
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts.items()], "doc_id long, text string, secrets string")
    ratios = secret_scan.log_ratios(secret_scan.count_caught(docs.limit(0)))
    got = {r["doc_id"]: r for r in secret_scan.secret_summary(secret_scan.find_secrets(docs, ratios)).collect()}
    assert {i: r["spans"] for i, r in got.items()} == {
        1: "assign:3:24", 2: "assign:21:41", 3: "access:0:18,hex:27:43", 4: "", 5: "", 6: "", 7: ""}
    assert got[3][1:4] == (0, 1, 1) and len(got[5]["base_sha256"]) == 64


def test_odd_documents_can_be_scanned(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    ratios = secret_scan.log_ratios(secret_scan.count_caught(docs))
    assert secret_scan.find_secrets(docs, ratios).count() == docs.count()


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("tile_words", [5, 4096])
def test_near_words_equal_a_comparison_of_all_pairs(spark, tile_words):
    rng = random.Random(8)
    words = sorted({"".join(rng.choices("abñ", [5, 2, 1], k=rng.randint(7, 9))) for _ in range(400)})
    counts = {w: rng.choice([2, 3, 30, 400]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: (r["n_near"], r["form_n"], r["form"]) for r in spelling_variants.near_words(table, tile_words).collect()}
    expected = {}
    for w in words:
        near = sorted((-counts[x], x) for x in words if one_edit(w, x))
        if near:
            expected[w] = (len(near), -near[0][0], near[0][1])
    assert got == expected


def test_variants_lead_to_their_root(spark):
    texts = ["Château château " * 100, "chateau " * 100, "chateaux " * 10, "chatea " * 5, "chateauxx " * 1, "CHATEAUXX", "ÉTAGÈRES étagères", None, "", "abcdefg hijklmn" * 2]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants.spelling_variants(docs).collect()}
    assert got["château"] == (None, "château", 200, 1, None)
    assert got["chateaux"] == ("chateau", "chateau", 10, 2, 100)
    assert got["chateauxx"] == (None, "chateauxx", 2, 1, None)
    assert "étagères" not in got and "chatea" not in got
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_roots_follow_long_chains(spark):
    links = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)], "word string, form string")
    assert {r["root"] for r in spelling_variants._roots(links).collect()} == {"w11"}
