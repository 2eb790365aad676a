"""Quality rules: base counts, and distance from how a language is usually written.

A text's character classes and common words are compared with those of all
texts in its language by Jensen-Shannon distance (0: the same mix, 1: nothing
in common).  Tables, symbol noise and shouted text lie far away from prose.
Every measure is a column expression of the row itself; one small aggregate
by language gives the references.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.common import ASCII_SPACES
from frostline.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent short words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "zu", "den", "das", "nicht", "von", "ist"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "with"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "que", "pour"],
}
# Character classes: two patterns and three sets; what is in none of them is a class too.
CLASS_PATTERNS = [r"\p{Ll}", r"\p{Lu}"]
CLASS_SETS = ["0123456789", ASCII_SPACES, ".,;:!?'\"()-"]
N_CLASSES = len(CLASS_PATTERNS) + len(CLASS_SETS) + 1


def _settled(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once for each row.

    They leave through a generator, so the optimizer doesn't copy their
    expressions into the lambdas that read them.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside word windows that occur twice or more in ``words``."""
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    rows = _settled(rows, windows=F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])))
    numbered = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = _settled(rows, ordered=F.when(repeats, F.sort_array(numbered)).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>")))

    def twice(x: Column, i: Column) -> Column:
        same = [F.coalesce(F.get("ordered", i + k)["hash"] == x["hash"], F.lit(False)) for k in (-1, 1)]
        return same[0] | same[1]

    places = F.sort_array(F.transform(F.filter("ordered", twice), lambda x: x["at"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate(
        places, start,
        lambda acc, at: F.struct(at.alias("last"), (acc["words"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("words")),
        lambda acc: acc["words"])
    return rows.withColumn("n_repeat_words", covered).drop("windows", "ordered")


def _count_of(text: str, characters: str) -> Column:
    """How many characters of a text are in a small set."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each text of ``docs`` (doc_id, text, lang); a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", text.alias("text"))
    rows = _settled(
        rows,
        words=F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""),
        lines=F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, ASCII_SPACES, "")) > 0),
    )
    rows = _repeated_words(rows)
    common = F.create_map(*[x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, words)))])
    rows = _settled(rows, common=F.coalesce(F.try_element_at(common, F.coalesce("lang", F.lit(""))), F.array().cast("array<string>")))
    hits = F.filter(F.transform("words", lambda w: F.array_position("common", F.lower(w))), lambda k: k > 0)
    classes = [F.regexp_count("text", F.lit(c)) for c in CLASS_PATTERNS] + [_count_of("text", c) for c in CLASS_SETS]
    rows = _settled(rows, hits=hits, classes=F.array(*[c.cast("long") for c in classes]))
    n_common = max(map(len, COMMON_WORDS.values()))
    by_word = [F.size(F.filter("hits", lambda k, n=n: k == n)).cast("long") for n in range(1, n_common + 1)]
    total = F.aggregate("classes", F.lit(0).cast("long"), lambda a, x: a + x)
    return rows.select(
        "doc_id", "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", ASCII_SPACES, "")).cast("long").alias("word_chars"),
        _count_of("text", SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.concat("classes", F.array(F.length("text") - total)).alias("classes"),
        F.array(*by_word, (F.size("words") - F.size("hits")).cast("long")).alias("common"),
    )


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two histograms of equal length; null where one is empty."""
    def total(h: Column) -> Column:
        return F.aggregate(h, F.lit(0.0), lambda a, x: a + x)

    def part(x: Column, middle: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    def shares(h: Column) -> Column:
        return F.transform(h, lambda x: F.try_divide(x, total(h)))

    terms = F.zip_with(shares(p), shares(q), lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.when((total(p) > 0) & (total(q) > 0), F.sqrt(F.greatest(F.lit(0.0), total(terms))))


def judge_texts(docs: DataFrame, max_class_distance: float = 0.3, max_word_distance: float = 0.5, min_words: int = 50) -> DataFrame:
    """Measures, distances and the verdict ``kept`` for each row of ``docs`` (doc_id, text, lang).

    A text fails the base rule with fewer than 10 words, or with over 20 % of
    its words in repeated windows.  Otherwise it is kept unless a histogram
    is too far from its language's; texts of under ``min_words`` words give
    too small a histogram to judge and pass.  Rows of a null or unlisted
    language are held against all others of that kind, by characters only.
    Null texts count as empty and fail; repeated rows get equal results.
    """
    measures = materialize(text_measures(docs), "text-measures")

    def summed(name: str, n: int) -> Column:
        return F.array(*[F.sum(F.col(name)[k]).cast("double") for k in range(n)])

    n_common = max(map(len, COMMON_WORDS.values())) + 1
    references = measures.groupBy(F.coalesce("lang", F.lit("")).alias("language")).agg(
        summed("classes", N_CLASSES).alias("usual_classes"), summed("common", n_common).alias("usual_common"))
    rows = measures.join(references, F.coalesce("lang", F.lit("")) == F.col("language"))
    rows = rows.withColumn("class_distance", js_distance(F.col("classes").cast("array<double>"), F.col("usual_classes")))
    rows = rows.withColumn("word_distance", js_distance(F.col("common").cast("array<double>"), F.col("usual_common")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    usual = (F.col("class_distance") <= max_class_distance) & (F.col("word_distance") <= max_word_distance)
    return (
        rows.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < min_words) | F.coalesce(usual, F.lit(True))))
        .drop("language", "usual_classes", "usual_common", "classes", "common")
    )
