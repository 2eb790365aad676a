"""A byte-level convolutional network that scores the quality of whole texts.

A text is cut into overlapping chunks of bytes.  Learned filters run over each
chunk, and the strongest answer of each filter is kept (max pooling).  The
document is the mean and the maximum of its chunks' answers, which a small
dense layer turns into one probability.  Training and scoring are numpy; Spark
spreads the scoring.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

CHUNK = 256
STEP = 240  # chunks overlap by the width of the filters and a little more
EMBEDDING = 8
FILTER_WIDTH = 6
STRIDE = 2
FILTERS = 32
HIDDEN = 16
CHUNKS_AT_ONCE = 128  # scoring them takes about 7 MB


def chunks_of(text: str | None) -> np.ndarray:
    """All chunks of a text, covering every byte; the last is filled up with zeros, an empty text is one of zeros."""
    data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    n = max(1, -(-(len(data) - CHUNK) // STEP) + 1)
    padded = np.zeros((n - 1) * STEP + CHUNK, np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


class QualityNetwork:
    """Weights, scoring and training."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "embedding": rng.normal(0, 0.5, (256, EMBEDDING)),
            "filters": rng.normal(0, (FILTER_WIDTH * EMBEDDING) ** -0.5, (FILTER_WIDTH * EMBEDDING, FILTERS)),
            "dense": rng.normal(0, (2 * FILTERS) ** -0.5, (2 * FILTERS, HIDDEN)), "dense_bias": np.zeros(HIDDEN),
            "out": rng.normal(0, HIDDEN**-0.5, HIDDEN), "out_bias": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.trained = False

    def pool(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest answer of each filter in each chunk, where it is, and the chunks' windows."""
        spans = np.lib.stride_tricks.sliding_window_view(chunks, FILTER_WIDTH, axis=1)[:, ::STRIDE]
        windows = self.weights["embedding"][spans].reshape(*spans.shape[:2], -1)
        answers = windows @ self.weights["filters"]
        return answers.max(axis=1), answers, spans

    def combine(self, pooled: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of documents whose chunks begin at ``starts``, with the layers' inputs."""
        counts = np.diff(np.append(starts, len(pooled)))[:, None]
        features = np.hstack([np.add.reduceat(pooled, starts) / counts, np.maximum.reduceat(pooled, starts)])
        hidden = np.maximum(features @ self.weights["dense"] + self.weights["dense_bias"], 0)
        logit = hidden @ self.weights["out"] + self.weights["out_bias"]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30))), hidden, features

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """One probability for each whole text; only a few of them are held at a time."""
        pooled, starts, n, waiting = [], [], 0, []

        def flush(least: int) -> None:
            nonlocal waiting
            if sum(map(len, waiting)) >= least:
                joined = np.concatenate(waiting)
                pooled.extend(self.pool(joined[at:at + CHUNKS_AT_ONCE])[0] for at in range(0, len(joined), CHUNKS_AT_ONCE))
                waiting = []

        for text in texts:
            chunks = chunks_of(text)
            starts.append(n)
            n += len(chunks)
            waiting.append(chunks)
            flush(CHUNKS_AT_ONCE)
        flush(1)
        return self.combine(np.concatenate(pooled), np.array(starts))[0] if starts else np.empty(0)

    def fit(self, texts: list[str], labels: list[int], epochs: int = 6, docs_at_once: int = 32, chunks_per_doc: int = 6,
            rate: float = 0.004, seed: int = 0) -> QualityNetwork:
        """Adam on the log loss.  Each epoch sees a part of every text's chunks, at least ``chunks_per_doc``; together they see all."""
        rng = np.random.default_rng(seed)
        labels = np.asarray(labels, np.float32)
        share = labels.mean().clip(0.01, 0.99)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps, w, self.trained = 0, self.weights, True
        for epoch in range(epochs):
            for picked in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // docs_at_once)):
                parts = []
                for i in picked:
                    chunks = chunks_of(texts[i])
                    part = min(len(chunks), max(chunks_per_doc, -(-len(chunks) // epochs)))
                    order = np.random.default_rng([seed, i]).permutation(len(chunks))
                    parts.append(chunks[np.sort(order.take(np.arange(epoch * part, (epoch + 1) * part), mode="wrap"))])
                starts = np.cumsum([0, *map(len, parts[:-1])])
                pooled, answers, spans = self.pool(np.concatenate(parts))
                score, hidden, features = self.combine(pooled, starts)
                # The rarer label counts as much as the other.
                balance = np.where(labels[picked] == 1, 0.5 / share, 0.5 / (1 - share))
                d_logit = ((score - labels[picked]) * balance / len(picked)).astype(np.float32)
                d_hidden = np.outer(d_logit, w["out"]) * (hidden > 0)
                d_features = d_hidden @ w["dense"].T
                doc = np.repeat(np.arange(len(picked)), [len(p) for p in parts])
                counts = np.array([len(p) for p in parts], np.float32)[doc, None]
                highest = pooled == features[doc, FILTERS:]
                d_pooled = d_features[doc, :FILTERS] / counts + d_features[doc, FILTERS:] * highest
                # Only the strongest window of each filter and chunk has a gradient.
                at = answers.argmax(axis=1)
                won = spans[np.arange(len(at))[:, None], at]
                grads = {
                    "filters": np.einsum("cf,cfk->kf", d_pooled, w["embedding"][won].reshape(*at.shape, -1)),
                    "embedding": np.zeros_like(w["embedding"]),
                    "dense": features.T @ d_hidden, "dense_bias": d_hidden.sum(axis=0),
                    "out": hidden.T @ d_logit, "out_bias": d_logit.sum(keepdims=True),
                }
                into = (d_pooled[:, :, None] * w["filters"].T).reshape(-1, EMBEDDING)
                for column in range(EMBEDDING):
                    grads["embedding"][:, column] = np.bincount(won.ravel(), into[:, column], 256)
                steps += 1
                for k, g in grads.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    w[k] -= (rate * (first[k] / (1 - 0.9**steps)) / (np.sqrt(second[k] / (1 - 0.99**steps)) + 1e-7)).astype(np.float32)
        return self


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, max_docs: int = 3000, max_text_bytes: int = 1 << 16) -> QualityNetwork:
    """Fit a network on at most ``max_docs`` labelled texts outside the held-out fifth.

    The sample is taken by a hash of the labelled ids, so reruns train on the
    same texts.  It is chosen before any text is read, and only its texts reach
    the driver.  Those above ``max_text_bytes`` are left out; of several texts
    of one id the first in order is taken.  Without any label the network stays
    untrained (``trained`` is false).
    """
    usable = labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # Hashes are spread evenly: this many in a million hold about twice the sample.
    share = 2 * max_docs * 1_000_000 // max(1, usable.count())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = usable.where(place <= share).orderBy(place, "doc_id").limit(max_docs)
    texts = docs.where(F.octet_length("text") <= max_text_bytes).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: r["doc_id"])
    network = QualityNetwork()
    return network.fit([r["text"] for r in rows], [r["quality"] for r in rows]) if rows else network


def score_quality(docs: DataFrame, network: QualityNetwork, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with ``score``, the probability of good quality.

    Whole texts are scored; null and empty ones alike get the score of an
    empty text.  A column that is called score already is replaced.
    """
    keep = [c for c in (keep or docs.columns) if c != "score"]
    rows = docs.select(*keep, F.col("text").alias("_text"))
    weights = network.weights

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = QualityNetwork()
        model.weights = weights
        for batch in batches:
            columns = [batch[c] for c in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(model.score(text.as_py() for text in batch["_text"]), pa.float64())], [*keep, "score"])

    return rows.mapInArrow(scores, StructType([*rows.schema.fields[:-1], StructField("score", DoubleType())]))
