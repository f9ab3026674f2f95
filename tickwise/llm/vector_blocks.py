"""Inner-product search of query vectors in blocks of candidate vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import materialize

BLOCK_ROWS = 4_096       # candidates of a block
BATCH_ROWS = 16_384      # queries that meet a block at once
STEP = 1_024             # candidates whose scores are bounded at once
SLACK = 1e-9             # relative error allowed for in bounds


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of ``width`` numbers, without NULLs, as one matrix."""
    if not len(column):
        return np.zeros((0, width))
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def is_finite(vector: Column) -> Column:
    """Whether a vector of doubles is there and has neither NULL nor non-finite components."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` (doubles) of the rows with an id and a vector without NULL or non-finite components."""
    return (table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & is_finite(F.col("vector"))))


def common_width(rows: DataFrame) -> int:
    """Length of all vectors of ``rows(vector)``, 0 if there are none. Vectors of different lengths have no inner product."""
    least, most = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if least != most:
        raise ValueError(f"vectors of different lengths: from {least} to {most} components")
    return most or 0


def principal_axes(rows: DataFrame, width: int, centred: bool = False) -> np.ndarray:
    """Right singular vectors of all vectors of ``rows(vector)``, the strongest first, from sums that are added up in Spark.

    With ``centred`` their mean is taken off first.
    """
    side = width + 1

    def products(batches):
        total = np.zeros((side, side))
        for batch in batches:
            part = np.hstack([as_matrix(batch["vector"], width), np.ones((batch.num_rows, 1))])
            total += part.T @ part
        yield pa.record_batch([np.arange(side ** 2, dtype=np.int32), total.ravel()], names=["cell", "sum"])

    total = np.zeros(side ** 2)
    for cell, value in rows.select("vector").mapInArrow(products, "cell int, sum double").groupBy("cell").agg(F.sum("sum")).collect():
        total[cell] = value
    total = total.reshape(side, side)
    mean = total[-1, :-1] / max(total[-1, -1], 1) * centred
    return np.linalg.eigh(total[:-1, :-1] - total[-1, -1] * np.outer(mean, mean))[1][:, ::-1]


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
                  k: int, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, row, score`` of each query's best candidates of a block with a score of ``least`` or more: all that can be
    among its ``k`` best, ties included.

    Candidates come by descending length. A query is done when its length times the candidate's can't reach its k-th
    best score. Before that, the first rotated components are multiplied out, and the lengths of what remains bound
    the rest (Cauchy-Schwarz); only candidates above the bound are scored in full.
    """
    length = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-length, kind="stable")
    vectors, length = vectors[order], length[order]
    head = max(1, axes.shape[1] // 4)
    turned, turned_queries = vectors @ axes, queries @ axes
    rest, query_rest = (np.linalg.norm(t[:, head:], axis=1) for t in (turned, turned_queries))
    query_length, least = np.linalg.norm(queries, axis=1), least.copy()
    best = np.full((len(queries), k), -np.inf)
    found = []
    for at in range(0, len(ids), STEP):
        part = slice(at, at + STEP)
        slack = SLACK * (1 + query_length * length[at])
        open_ = np.flatnonzero(query_length * length[at] + slack >= least)
        if not len(open_):
            break
        scores = turned_queries[open_, :head] @ turned[part, :head].T
        within = scores + np.outer(query_rest[open_], rest[part]) + slack[open_, None] >= least[open_, None]
        if 8 * within.sum() > within.size:
            scores = queries[open_] @ vectors[part].T
        else:
            q, c = np.nonzero(within)
            scores = np.full(within.shape, -np.inf)
            scores[q, c] = (queries[open_[q]] * vectors[part][c]).sum(axis=1)
        scores[query_ids[open_, None] == ids[order[part]]] = -np.inf
        top = -np.partition(-np.hstack([best[open_], scores]), k - 1, axis=1)[:, :k]
        best[open_], least[open_] = top, np.maximum(least[open_], top.min(axis=1))
        near = scores >= np.maximum(least - slack, -np.finfo(float).max)[open_, None]
        q, c = np.divmod(np.flatnonzero(near), near.shape[1])
        found.append((open_[q], c + at))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    q, c = (np.concatenate(part) for part in zip(*found))
    scores = (queries[q] * vectors[c]).sum(axis=1)
    kept = scores >= (least - SLACK * query_length * length[0])[q]
    return q[kept], order[c[kept]], scores[kept]


def search_blocks(candidates: DataFrame, queries: DataFrame, k: int, axes: np.ndarray, asked: int) -> DataFrame:
    """``query_id, id, score`` of what may be among the ``k`` best of ``candidates(block, id, vector)`` for each of the
    ``asked`` rows of ``queries(id, vector, least, blocks)``, which name the blocks that each query looks into.

    Queries meet a block in batches, so that a task holds one block and one batch. A block is only sent to batches that
    ask for it. ``queries`` are read twice, so they should be stored.
    """
    width = len(axes)

    def search(block: pa.Table, batch: pa.Table) -> pa.Table:
        own, theirs = ((t["id"].to_numpy(), as_matrix(t["vector"], width)) for t in (block, batch))
        query, row, score = best_in_block(*own, *theirs, batch["least"].to_numpy(), k, axes)
        return pa.table([theirs[0][query], own[0][row], score], names=["query_id", "id", "score"])

    sent = (queries.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(max(1, -(-asked // BATCH_ROWS)))))
            .withColumn("block", F.explode("blocks")).drop("blocks"))
    dealt = candidates.join(sent.select("block", F.col("batch").alias("asking")).distinct(), "block")
    return (dealt.groupBy("block", "asking").cogroup(sent.groupBy("block", "batch"))
            .applyInArrow(search, "query_id long, id long, score double"))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` best of each query, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
