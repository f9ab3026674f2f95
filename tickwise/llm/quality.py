"""Quality scores from a supervised subword embedding classifier.

Every word gives hashed features: the word, its character n-grams, and a mark if it repeats the word before it. A document is the average of its features' learned vectors, followed by a softmax layer. Training is
stochastic gradient descent in numpy on a sample of labelled documents, bounded in documents and in features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.labelled import remainder, training_rows
from tickwise.session import materialize
from tickwise.sources.tables import read_table

TRAINING_ROWS = 4_000    # bound on the labelled documents that are fitted
TRAINING_FEATURES = 40_000_000       # bound on their distinct features, 8 bytes each, which the fit holds in memory
BITS = 17                # of a hashed feature
SIZE = 8                 # length of the vectors
EPOCHS, RATE = 5, 0.3
REPEAT = 1 << BITS       # feature of a word that repeats the one before it
REPEATS_COUNT = 10       # times that such a word counts
PART = 100_000           # words hashed at once
BYTE_KEYS = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
PLACE_KEYS = np.random.default_rng(2).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def text_features(text: str | None) -> np.ndarray:
    """Hashed features of a text, repeats included: words, four-byte n-grams with word ends, repeated words."""
    words, found = (text or "").encode("utf-8", "replace").split(), []
    for at in range(0, len(words), PART):
        joined = b" %b " % b" ".join(words[at:at + PART])
        grams = np.ndarray(max(0, len(joined) - 3), "<u4", joined, strides=(1,))
        ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        place = np.arange(len(joined)) - np.repeat(ends, np.diff(ends, append=len(joined)))
        keys = BYTE_KEYS[np.frombuffer(joined, np.uint8)] * PLACE_KEYS[place % 64]
        hashed = np.add.reduceat(keys, ends[:-1])
        repeats = REPEATS_COUNT * int((hashed[1:] == hashed[:-1]).sum())
        found += [(grams * np.uint32(2654435761)) >> np.uint32(32 - BITS), hashed >> np.uint64(64 - BITS),
                  np.full(repeats, REPEAT)]
    return np.concatenate([f.astype(np.int32) for f in found]) if found else np.zeros(0, np.int32)


def feature_shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a text and the share that each has of all."""
    features, counts = np.unique(text_features(text), return_counts=True)
    return features, (counts / max(counts.sum(), 1)).astype(np.float32)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit by stochastic gradient descent; returns each feature's weight for label 1 against 0, and the bias."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (REPEAT + 1, SIZE)).astype(np.float32) / SIZE
    layer, bias = np.zeros((2, SIZE), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            features, shares, label = examples[i]
            rate = RATE * (1 - done / steps)
            done += 1
            mean = shares @ vectors[features]
            odds = layer @ mean + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            pull = error @ layer
            layer -= rate * np.outer(error, mean)
            bias -= rate * error
            vectors[features] -= (rate * 20) * np.outer(np.sqrt(shares), pull)
    return vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0])


def text_score(weights: np.ndarray, bias: float, text: str | None) -> float:
    """Probability of label 1; that of the bias alone if the text has no words."""
    features = text_features(text)
    odds = bias + (weights[features].mean() if len(features) else 0)
    return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def training_examples(rows: DataFrame, most_features: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Features, shares and label of the sampled texts, in order of ``place`` as far as ``most_features`` allow."""
    def features(batches):
        for batch in batches:
            found = [feature_shares(t) for t in batch["text"]]
            yield pd.DataFrame({"features": [f[0].tobytes() for f in found], "shares": [f[1].tobytes() for f in found],
                                "label": batch["label"], "place": batch["place"]})

    found = materialize(rows.mapInPandas(features, "features binary, shares binary, label int, place long"))
    sizes = sorted(found.select("place", F.length("features") / 4).collect())
    fitting = np.searchsorted(np.cumsum([size for _, size in sizes]), most_features, "right")
    if fitting < len(sizes):
        found = found.where(F.col("place") < sizes[fitting][0])
    examples = sorted((bytes(r["features"]), bytes(r["shares"]), r["label"]) for r in found.collect())
    return [(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32), y) for b, s, y in examples]


def score_quality(docs: DataFrame, labels: DataFrame, parts: int = 3, held_out: int = 1,
                  most_features: int = TRAINING_FEATURES) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that a text's label is 1. Every row and column stays.

    ``labels(doc_id, quality)`` train the model, leaving out the ids whose hash remainder is ``held_out``. Texts are
    read whole. NULL and empty texts get the score of the bias; without any label every score is 0.5.
    """
    rows = training_rows(docs, labels, "quality", parts, held_out, TRAINING_ROWS)
    weights, bias = train(training_examples(rows, most_features))

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            yield pa.array((text_score(weights, bias, t.as_py()) for t in part), pa.float64())

    return docs.withColumn("quality_score", score(F.col("text")))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, with a mark on those kept out of training."""
    scored = score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
