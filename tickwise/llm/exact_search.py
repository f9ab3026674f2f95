"""Exact search for the largest inner products, longest vectors first.

Candidates are dealt to blocks by descending length. The longest vectors of all give every query a score that its
results must reach. A query goes to the blocks whose longest vector can reach it. There, candidates are pruned by length
and by partial sums of rotated components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.vector_blocks import (BLOCK_ROWS, SLACK, as_matrix, common_width, principal_axes, ranked,
                                        search_blocks, usable_vectors)
from tickwise.session import materialize
from tickwise.sources.tables import read_table

LEADERS = 1_024          # longest vectors that set the scores to reach; a bounded number


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` largest inner products of each query with ``vectors(id, vector)``.

    ``queries(id, vector)`` never find the row with their own id. Fewer rows come out if there are fewer candidates.
    Whole-number components give exact scores up to 2 to the power of 53. Ties go to the smaller id. Vectors of different
    lengths raise an error. Repeated candidates count each.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = materialize(vectors.withColumn("square", squares))
    count, asked, width = rows.count(), queries.count(), common_width(rows)
    if not count or not asked:
        return queries.selectExpr("id query_id", "1 rank", "id", "0D score").limit(0)
    leaders = rows.orderBy(F.desc("square"), "id").limit(LEADERS).collect()
    lead_ids, lead = np.array([r["id"] for r in leaders]), np.array([r["vector"] for r in leaders]).reshape(-1, width)
    axes = principal_axes(rows, width)
    blocks = -(-count // BLOCK_ROWS)
    dealt = materialize(rows.repartitionByRange(blocks, F.desc("square"), "id")
                        .select(F.spark_partition_id().alias("block"), "square", "id", "vector"))
    bounds = dealt.groupBy("block").agg(F.sqrt(F.max("square"))).collect()
    numbers, longest = np.array([b[0] for b in bounds]), np.array([b[1] for b in bounds])

    def with_least(batches):
        for batch in batches:
            own = as_matrix(batch["vector"], width)
            scores = own @ lead.T
            scores[batch["id"].to_numpy()[:, None] == lead_ids] = -np.inf
            scores = np.hstack([scores, np.full((len(own), k), -np.inf)])
            least = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
            within = np.outer(np.linalg.norm(own, axis=1), longest) * (1 + SLACK) + SLACK >= least[:, None]
            ends = np.concatenate([[0], np.cumsum(within.sum(axis=1))]).astype(np.int32)
            asks = pa.ListArray.from_arrays(ends, numbers[np.nonzero(within)[1]].astype(np.int32))
            yield pa.record_batch([batch["id"], batch["vector"], pa.array(least), asks], names=["id", "vector", "least", "blocks"])

    sent = materialize(queries.select("id", "vector")
                       .mapInArrow(with_least, "id long, vector array<double>, least double, blocks array<int>"))
    return ranked(search_blocks(dealt.drop("square"), sent, k, axes, asked), k)


def largest_scores(spark, tables_dir: str) -> DataFrame:
    """For every hundredth embedding the ten others with the largest inner product in whole steps of 1/1024."""
    rows = usable_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    steps = rows.select("id", F.transform("vector", lambda x: F.floor(x * 1024).cast("double")).alias("vector"))
    found = largest_inner_products(steps, steps.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
