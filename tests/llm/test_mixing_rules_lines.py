"""Source mix, quality rules and line dedup against plain Python versions."""

import re
from collections import Counter, defaultdict

import pytest

from frostline.llm import line_dedup, mixing, text_rules

from .rows import SCHEMA, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes):
    """Give out the total by weight, cap, and share what is above again, until nothing is."""
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, open_ = dict.fromkeys(sizes, 0.0), {s for s in sizes if sizes[s]}
    while open_:
        rest = sum(sizes.values()) - sum(target[s] for s in sizes if s not in open_)
        level = rest / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 3 * sizes[s]}
        for s in over or open_:
            target[s] = min(3.0 * sizes[s], level * weights[s])
        open_ = open_ - over if over else set()
    return target


def test_mix_meets_its_targets(spark):
    rows = odd_documents() + [(1000 + i, "tiny source", "en", "a0", None, None, None, None) for i in range(3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [r.asDict() for r in mixing.words_taken(mixing.mix_sources(docs)).collect()]
    again = [r.asDict() for r in mixing.words_taken(mixing.mix_sources(docs)).collect()]
    assert sorted(map(str, found)) == sorted(map(str, again))
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter((r[0], len(WORD.findall(r[1] or ""))) for r in rows)
    targets, taken = plain_targets(sizes), defaultdict(int)
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source_no"]] += r["taken"]
    for number, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        row = next(r for r in found if r["source_no"] == number)
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert taken[number] == pytest.approx(targets[source], rel=0.02, abs=2)


@pytest.mark.parametrize("doc_id", [lambda i: None, lambda i: 7, lambda i: i])
def test_mixed_documents_meet_the_targets_whatever_their_ids(spark, tmp_path, doc_id):
    rows = [(doc_id(i), f"n{i} " + "word " * 19, f"s{i % 2}") for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(str(tmp_path / "docs"))
    mixed = mixing.mixed_documents(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert {tuple(r) for r in mixed} <= set(rows)
    taken = Counter(r["source"] for r in mixed)
    assert taken["s0"] == pytest.approx(200, rel=0.1) and taken["s1"] == pytest.approx(400, rel=0.1)


def test_every_stretch_of_the_mix_is_near_the_weights(spark):
    docs = spark.createDataFrame([(i, "a b c d e f g h i j", "en", f"s{i % 3}") for i in range(3000)], "doc_id long, text string, lang string, source string")
    slots = mixing.mix_sources(docs, block_words=10).parts.select("slot", "source_no").distinct().orderBy("slot").collect()
    for at in range(0, len(slots) - 100, 100):
        counts = Counter(r["source_no"] for r in slots[at:at + 100])
        assert all(abs(counts[s] - 100 * (s + 1) / 6) <= 3 for s in range(3))


def test_empty_table_gives_an_empty_mix(spark):
    assert mixing.words_taken(mixing.mix_sources(spark.createDataFrame([], SCHEMA))).count() == 0


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts(spark):
    rows = odd_documents() + [(500, "a b c d e f\na b c d e\n\na b c d e f\n## <x>\n \n", "en", "s", 1, 1, "", "")]
    found = text_rules.judge_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter((r["doc_id"], *(r[n] for n in names)) for r in found) == Counter((r[0], *plain_measures(r[1])) for r in rows)
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_unusual_writing_is_rejected(spark):
    prose = "the house of the river and a light in the green stone is under that walked way to it"
    rows = [(i, " ".join((prose.split() * 9)[i:i + 70 - i % 9][::1 + i % 2] + [f"w{i}x{k}" for k in range(40)]), "en") for i in range(50)]
    rows += [(100, " ".join(f"Q{k}$$$ Z{k}###" for k in range(60)), "en"), (101, "A B!! " + " ".join(f"{k}" for k in range(8)), "en")]
    kept = {r["doc_id"]: r["kept"] for r in text_rules.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept[100] and kept[101]  # the second is too short to judge
    assert text_rules.judge_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_removed(docs, min_words):
    """Lines inside any run of at least ``min_words`` words that occurred at an earlier place."""
    docs = sorted(docs)
    lines = {d: [(i, x.strip(" "), len(WORD.findall(x))) for i, x in enumerate(t.split("\n")) if WORD.search(x)] for d, t in docs}
    seen, gone = {}, defaultdict(set)
    for d, _ in docs:
        for a in range(len(lines[d])):
            for b in range(a + 1, len(lines[d]) + 1):
                run = lines[d][a:b]
                if sum(x[2] for x in run) >= min_words and seen.setdefault(tuple(x[1] for x in run), (d, a)) != (d, a):
                    gone[d].update(range(run[0][0], run[-1][0] + 1))
    return gone


def test_repeated_runs_go_and_first_ones_stay(spark):
    import random
    rng = random.Random(3)
    pool = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(12)] + [" ".join("long line of more than ten words in all its one breath".split())]
    docs = [(i, "\n".join(rng.choices([*pool, "", " "], k=rng.randint(1, 14)))) for i in range(60)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_words=10).collect()
    gone = plain_removed(docs, 10)
    assert sum(map(len, gone.values())) > 50
    for r in found:
        lines = dict(docs)[r["doc_id"]].split("\n")
        assert r["text"] == "\n".join(x for i, x in enumerate(lines) if i not in gone[r["doc_id"]])
        assert r["n_lines_removed"] == len(gone[r["doc_id"]])


def test_line_dedup_of_odd_rows(spark):
    rows = odd_documents()
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(r[:2] for r in rows)
    assert set(SCHEMA.replace(",", "").split()[::2]) < set(found[0].asDict())
