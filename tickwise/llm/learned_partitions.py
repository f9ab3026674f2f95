"""Approximate nearest neighbours by learned partitions.

On a bounded sample the graph of nearest neighbours is cut into parts of equal size. A small classifier learns in which
parts a vector's neighbours lie. It places every row of the table in its most probable part and sends each query to
several. How many is measured on the sample, so that the wanted recall is reached; what a query finds is ranked exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.vector_blocks import (BLOCK_ROWS, as_lists, as_matrix, common_width, ranked, search_blocks,
                                        usable_vectors)
from tickwise.session import materialize
from tickwise.sources.tables import read_table

SAMPLE = 6_000           # vectors that the parts and the classifier are learned from
LEVELS = 4               # the graph is halved so many times
NEIGHBOURS = 20
RECALL = 0.95            # wanted on the sample; the rest of the table has closer neighbours and some loss
HIDDEN, EPOCHS, BATCH, RATE = 64, 30, 128, 0.05


def nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    """Indexes of each vector's ``k`` largest inner products with others, in blocks of rows."""
    out = []
    for at in range(0, len(vectors), 1024):
        scores = vectors[at:at + 1024] @ vectors.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        out.append(np.argpartition(-scores, min(k, len(vectors) - 1) - 1, axis=1)[:, :k])
    return np.concatenate(out)


def halved_graph(neighbours: np.ndarray, levels: int, rng) -> np.ndarray:
    """Part of each node after halving the graph ``levels`` times along its slowest mode, at the median."""
    part = np.zeros(len(neighbours), np.int64)
    for _ in range(levels):
        value = rng.normal(size=len(part))
        linked = part[neighbours] == part[:, None]
        for _ in range(40):
            spread = (value[neighbours] * linked).sum(axis=1)
            np.add.at(spread, neighbours[linked], np.repeat(value, linked.sum(axis=1)))
            value = spread + value
            for p in np.unique(part):
                own = part == p
                value[own] -= value[own].mean()
                value[own] /= np.linalg.norm(value[own]) or 1
        upper = np.zeros(len(part), np.int64)
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            upper[own[np.argsort(value[own], kind="stable")[len(own) // 2:]]] = 1
        part = part * 2 + upper
    return part


class PartClassifier:
    """One hidden layer and softmax, trained by stochastic gradient descent with momentum."""

    def __init__(self, vectors: np.ndarray, shares: np.ndarray, rng):
        self.scale = 1 / max(float(np.sqrt((vectors ** 2).mean())), 1e-300)
        self.layers = [rng.normal(size=s) / np.sqrt(s[0]) for s in ((vectors.shape[1], HIDDEN), (HIDDEN, shares.shape[1]))]
        pushes = [np.zeros_like(w) for w in self.layers]
        for _ in range(EPOCHS):
            order = rng.permutation(len(vectors))
            for at in range(0, len(order), BATCH):
                rows = order[at:at + BATCH]
                inputs = vectors[rows] * self.scale
                hidden = np.maximum(inputs @ self.layers[0], 0)
                error = (softmax(hidden @ self.layers[1]) - shares[rows]) / len(rows)
                slopes = [inputs.T @ ((error @ self.layers[1].T) * (hidden > 0)), hidden.T @ error]
                for weights, push, slope in zip(self.layers, pushes, slopes):
                    push *= 0.9
                    push -= RATE * slope
                    weights += push

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, the most probable first."""
        odds = np.maximum(vectors * self.scale @ self.layers[0], 0) @ self.layers[1]
        return np.argsort(-odds, axis=1, kind="stable")


def softmax(odds: np.ndarray) -> np.ndarray:
    grown = np.exp(odds - odds.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def learn_parts(vectors: np.ndarray, recall: float, seed: int = 5) -> tuple[PartClassifier, int]:
    """The classifier and the number of parts a query has to visit for the wanted recall on the sample."""
    rng = np.random.default_rng(seed)
    neighbours = nearest(vectors, NEIGHBOURS)
    part, parts = halved_graph(neighbours, LEVELS, rng), 1 << LEVELS
    shares = np.stack([(part[neighbours] == p).mean(axis=1) for p in range(parts)], axis=1)
    held = np.arange(len(vectors)) % 8 == 0
    model = PartClassifier(vectors[~held], shares[~held], rng)
    ranked = model.ranked_parts(vectors)
    home = ranked[:, 0]
    visited = np.argsort(ranked[held], axis=1)                     # place of each part in a query's order
    places = np.sort(np.take_along_axis(visited, home[neighbours[held]], axis=1).ravel())
    return model, int(places[min(len(places) - 1, int(recall * len(places)))]) + 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, id, score``: about ``recall`` of the ``k`` largest inner products of each query.

    ``vectors(id, vector)`` are all searchable; ``queries(id, vector)`` never find their own id. Scores are exact and
    ties go to the smaller id. The best of the sample count as found and set the score that a query starts from. A row
    given twice is found once. Tables too small to be cut into parts that hold ``k`` rows each are searched whole.
    """
    rows = materialize(vectors)
    count, asked, width = rows.count(), queries.count(), common_width(rows)
    if not count or not asked:
        return queries.selectExpr("id query_id", "1 rank", "id", "0D score").limit(0)
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    sample_ids, sample = np.array([r["id"] for r in drawn]), np.array([r["vector"] for r in drawn]).reshape(-1, width)
    if len(sample) >= (NEIGHBOURS << LEVELS):
        model, visits = learn_parts(sample, recall)
        probable = model.ranked_parts
    else:
        visits, probable = 1, lambda x: np.zeros((len(x), 1), int)

    def place(batches):
        for batch in batches:
            yield batch.append_column("part", pa.array(probable(as_matrix(batch["vector"], width))[:, 0].astype(np.int32)))

    placed = materialize(rows.select("id", "vector").mapInArrow(place, "id long, vector array<double>, part int"))
    # A part is searched in blocks of bounded size, however many rows it has drawn.
    pieces = np.zeros(1 << LEVELS, np.int64)
    for part, size in placed.groupBy("part").count().collect():
        pieces[part] = -(-size // BLOCK_ROWS)
    first = np.cumsum(pieces) - pieces
    lookup = lambda values: F.array(*(F.lit(int(v)) for v in values))[F.col("part")]
    dealt = placed.select((lookup(first) + F.pmod(F.xxhash64("id"), lookup(pieces))).cast("int").alias("block"), "id", "vector")

    def send(batches):
        for batch in batches:
            own = as_matrix(batch["vector"], width)
            scores = own @ sample.T
            scores[batch["id"].to_numpy()[:, None] == sample_ids] = -np.inf
            best = np.argpartition(-scores, min(k, len(sample)) - 1, axis=1)[:, :k]
            exact = np.where(np.take_along_axis(scores, best, axis=1) > -np.inf, (own[:, None] * sample[best]).sum(axis=2), -np.inf)
            least = exact.min(axis=1) if best.shape[1] == k else np.full(len(own), -np.inf)
            blocks = [[b for p in parts for b in range(first[p], first[p] + pieces[p])]
                      for parts in probable(own)[:, :visits]] if len(own) else []
            yield pa.record_batch([batch["id"], batch["vector"], pa.array(least), pa.array(blocks, pa.list_(pa.int32())),
                                   as_lists(sample_ids[best]), as_lists(exact)],
                                  names=["id", "vector", "least", "blocks", "known", "scores"])

    sent = materialize(queries.select("id", "vector").mapInArrow(
        send, "id long, vector array<double>, least double, blocks array<int>, known array<long>, scores array<double>"))
    known = (sent.select(F.col("id").alias("query_id"), F.explode(F.arrays_zip("known", "scores")).alias("hit"))
             .select("query_id", F.col("hit.known").alias("id"), F.col("hit.scores").alias("score"))
             .where(F.col("score") > float("-inf")))
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    found = search_blocks(dealt, sent.drop("known", "scores"), k, axes, asked)
    return ranked(found.union(known).groupBy("query_id", "id").agg(F.max("score").alias("score")), k)


def embedding_neighbours(spark, tables_dir: str) -> DataFrame:
    """For every twentieth embedding the twenty nearest others that the learned partitions lead to."""
    rows = usable_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    rows = rows.where(F.exists("vector", lambda x: x != 0))
    found = nearest_neighbours(rows, rows.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
