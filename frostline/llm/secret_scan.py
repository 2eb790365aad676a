"""Find secrets in texts: by their usual patterns, and by how random their characters are.

Patterns catch what is written next to a telling name or has a known prefix.
Other secrets are only recognised by their characters.  Two Markov models, one
of random strings and one of ordinary identifiers, give the probability of each
character after the one before it; a string that is far likelier under the first is a
secret.  The models are counted from labelled strings.  By default those are
all that the patterns catch in the corpus, against all other long strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Each kind's pattern and the fewest characters that its last group (or all of it) must have.
PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 16),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

# Strings that the models judge.
LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Letters of both cases share a code; a change of case is part of the step.
# Separators have none: paths and names are as full of them as secrets.
_CODE = np.zeros(256, np.int64)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[48:58] = np.arange(27, 37)
CODES = 37
STEPS = CODES * CODES * 2
# Every model holds some share of strings whose characters are drawn evenly from 62.
EVEN = 1 / 62
EVEN_SHARE = {1: 0.5, 0: 0.05}
MIN_LOG_RATIO = 20.0

SECRETS = "array<struct<kind: string, start: bigint, end: bigint>>"


def steps(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every step from a letter or digit to the next, as a number, and the place of its string in the list."""
    raw = np.frombuffer("\n".join(strings).encode("ascii", "replace"), np.uint8)
    code, upper = _CODE[raw], (raw >= 65) & (raw <= 90)
    letters = (code > 0) & (code <= 26)
    flips = letters[1:] & letters[:-1] & (upper[1:] != upper[:-1])
    inside = (code[1:] > 0) & (code[:-1] > 0)
    owner = np.cumsum(raw == 10)[1:]
    return ((code[:-1] * CODES + code[1:]) * 2 + flips)[inside], owner[inside]


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """``(start, kind number, kind, end)`` of what the patterns catch, and the secret part's start, in code points."""
    found = []
    for number, (kind, (pattern, fewest)) in enumerate(PATTERNS.items()):
        if kind == "assign" and ":" not in text and "=" not in text:
            continue
        for match in pattern.finditer(text):
            secret = match.start(match.lastindex or 0)
            if match.end() - secret >= fewest:
                found.append((match.start(), number, match.end(), secret))
    return sorted(found)


def _long_strings(text: str, caught: list[tuple[int, int, int, int]]) -> Iterator[re.Match]:
    """Long strings that overlap nothing that the patterns caught."""
    for match in LONG_STRING.finditer(text):
        if not any(start < match.end() and match.start() < end for start, _, end, _ in caught):
            yield match


def count_caught(docs: DataFrame) -> DataFrame:
    """Steps of all strings that the patterns catch (``secret`` 1) and of all other long ones (0), counted as ``n``."""
    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, STEPS), np.int64)
        for batch in batches:
            strings: tuple[list[str], list[str]] = ([], [])
            for text in batch["text"].to_pylist():
                caught = pattern_spans(text or "")
                strings[1].extend(text[secret:end] for _, _, end, secret in caught)
                strings[0].extend(m[0] for m in _long_strings(text or "", caught))
            for secret in (0, 1):
                counts[secret] += np.bincount(steps(strings[secret])[0], minlength=STEPS)
        secret, step = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(secret), pa.array(counts[secret, step])], ["step", "secret", "n"])

    return docs.select("text").mapInArrow(label, "step long, secret long, n long").groupBy("step", "secret").agg(F.sum("n").alias("n"))


def count_labelled(samples: DataFrame) -> DataFrame:
    """Steps of given strings: ``samples`` has columns ``text`` and ``secret`` (1 for a secret, 0 for an identifier)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["secret"].to_numpy(zero_copy_only=False)
            step, owner = steps([t.replace("\n", " ") for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(labels[owner].astype(np.int64))], ["step", "secret"])

    rows = samples.where(F.col("text").isNotNull() & F.col("secret").isin(0, 1)).select("text", "secret")
    return rows.mapInArrow(count, "step long, secret long").groupBy("step", "secret").agg(F.count("*").alias("n"))


def log_ratios(counted: DataFrame) -> np.ndarray:
    """How much likelier each step is in a random string than in an identifier, as a logarithm.

    At most ``STEPS`` rows of each label reach the driver.  A model without
    any strings to learn from takes all steps as equally likely.
    """
    counts = np.zeros((2, CODES, CODES * 2))
    for row in counted.collect():
        counts[row["secret"]].reshape(-1)[row["step"]] = row["n"]
    totals = counts.sum(axis=2, keepdims=True)
    learned = np.where(totals > 0, counts / np.maximum(totals, 1), EVEN)
    models = [(1 - EVEN_SHARE[label]) * learned[label] + EVEN_SHARE[label] * EVEN for label in (0, 1)]
    return np.log(models[1] / models[0]).reshape(-1)


def find_secrets(docs: DataFrame, ratios: np.ndarray, keep: list[str] | None = None, min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with ``secrets``: kind, start and end of each secret found.

    Places are in code points, the end is exclusive, and secrets are in order
    of their start, then kind.  Strings of kind ``random`` have a log-likelihood
    ratio of at least ``min_log_ratio`` and overlap no other secret.  Null and empty
    texts hold none.  A column already called secrets is replaced.
    """
    keep = [c for c in (keep or docs.columns) if c != "secrets"]
    rows = docs.select(*keep, F.col("text").alias("_text"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found, strings, places = [], [], []
            for i, text in enumerate(batch["_text"].to_pylist()):
                caught = pattern_spans(text or "")
                found.append([(start, number, end) for start, number, end, _ in caught])
                for match in _long_strings(text or "", caught):
                    strings.append(match[0])
                    places.append((i, match.start(), match.end()))
            step, owner = steps(strings)
            for k in np.flatnonzero(np.bincount(owner, ratios[step], len(strings)) >= min_log_ratio):
                i, start, end = places[k]
                found[i].append((start, len(PATTERNS), end))
            secrets = [[{"kind": KINDS[number], "start": start, "end": end} for start, number, end in sorted(spans)] for spans in found]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(secrets, span)], [*keep, "secrets"])

    return rows.mapInArrow(scan, StructType([*rows.schema.fields[:-1], StructField("secrets", StructType.fromDDL(f"s {SECRETS}")["s"].dataType)]))


def span_text(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_summary(found: DataFrame) -> DataFrame:
    """Per document: how many secrets each pattern caught, a digest of their places, and the places of all."""
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    caught = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(span_text(caught), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))
