"""Centroid clustering of whole-number vectors with exact distances.

Vectors are stored beside their leading coordinates along the principal axes and the length of what these leave out.
For a vector and a centroid, the squared distance of the leading coordinates plus the squared difference of the two
lengths is never more than the squared distance. Only centroids that this bound can't exclude are compared in full, in
whole numbers. So rounding decides nothing, and every run gives the same clusters.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.vector_blocks import as_lists, as_matrix, is_finite, principal_axes
from tickwise.session import materialize
from tickwise.sources.tables import read_table

CLUSTERS, ROUNDS = 40, 5
LEADING = 16             # stored coordinates along the principal axes
SLACK = 1e-9             # relative error allowed for in bounds
STEP = 8_192             # vectors whose bounds are held at once


def turned(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates of each vector and the length of the others."""
    all_ = vectors @ axes
    return all_[:, :LEADING], np.linalg.norm(all_[:, LEADING:], axis=1)


def nearest_centroids(vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
                      axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smallest of equally near ones, and the squared distance."""
    centre_leading, centre_rest = turned(centroids, axes)
    size = (leading ** 2).sum(axis=1) + rest ** 2
    centre_size = (centre_leading ** 2).sum(axis=1) + centre_rest ** 2
    # The squares of both parts, written out, so that one product of matrices gives all bounds.
    bound = (size[:, None] + centre_size
             - 2 * (np.hstack([leading, rest[:, None]]) @ np.hstack([centre_leading, centre_rest[:, None]]).T))
    exact = lambda row, centre: ((vectors[row] - centroids[centre]) ** 2).sum(axis=1)
    everyone = np.arange(len(vectors))
    reach = exact(everyone, bound.argmin(axis=1)) + SLACK * (size + centre_size.max())
    row, centre = np.nonzero(bound <= reach[:, None])
    distance = exact(row, centre)
    order = np.lexsort((centre, distance, row))
    first = order[np.searchsorted(row, everyone)]
    return centre[first], distance[first]


def assigned(batch: pa.RecordBatch, centroids: np.ndarray, axes: np.ndarray):
    """``ids, vectors, clusters, distances`` of a batch of stored rows, step by step."""
    for at in range(0, batch.num_rows, STEP):
        part = batch.slice(at, STEP)
        vectors = as_matrix(part["vector"], len(axes))
        leading = as_matrix(part["leading"], min(LEADING, len(axes)))
        yield part["id"], vectors, *nearest_centroids(vectors, leading, part["rest"].to_numpy(), centroids, axes)


def cluster_vectors(vectors: DataFrame, width: int, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance`` (squared) of every row of ``vectors(id, vector)``, and the final centroids.

    Vectors are arrays of ``width`` whole numbers of type long, none NULL; components stay below 2 to the power of 27, so
    that distances fit. The first centroids are the vectors whose seed and id have the smallest SHA-256; with fewer vectors
    there are fewer clusters. Each round moves every centroid to the mean of its vectors, rounded down; one without vectors stays.
    Repeated rows count each. Rows without an id are clustered too, but come last as first centroids.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.select("vector").orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return vectors.selectExpr("id", "0 cluster", "0L distance").limit(0), np.zeros((0, width), np.int64)
    centroids = np.array([r["vector"] for r in first], np.int64)
    axes = principal_axes(vectors, width, centred=True)

    def store(batches):
        for batch in batches:
            leading, rest = turned(as_matrix(batch["vector"], width), axes)
            yield pa.record_batch([batch["id"], batch["vector"], as_lists(leading), pa.array(rest)], names=["id", "vector", "leading", "rest"])

    rows = materialize(vectors.select("id", "vector").mapInArrow(store, "id long, vector array<long>, leading array<double>, rest double"))

    def sums(batches):
        total = np.zeros((len(centroids), width + 1), np.int64)
        for batch in batches:
            for _, members, cluster, _ in assigned(batch, centroids, axes):
                order = np.argsort(cluster, kind="stable")
                present, starts = np.unique(cluster[order], return_index=True)
                total[present, :-1] += np.add.reduceat(members[order], starts)
                total[present, -1] += np.bincount(cluster)[present]
        yield pa.record_batch([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["cell", "sum"])

    for _ in range(rounds):
        total = np.zeros(centroids.size + len(centroids), np.int64)
        for cell, value in rows.mapInArrow(sums, "cell int, sum long").groupBy("cell").agg(F.sum("sum")).collect():
            total[cell] = value
        total = total.reshape(len(centroids), width + 1)
        filled = total[:, -1] > 0
        centroids = np.where(filled[:, None], total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)

    def assign(batches):
        for batch in batches:
            for ids, _, cluster, distance in assigned(batch, centroids, axes):
                yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return rows.mapInArrow(assign, "id long, cluster int, distance long"), centroids


def embedding_clusters(spark, tables_dir: str) -> DataFrame:
    """Forty clusters of the 64-component embeddings in steps of 1/256, with the tightness of each and of all."""
    vector = F.col("embedding").cast("array<double>")
    whole = F.transform("vector", lambda x: F.floor(x * 256).cast("long"))
    rows = (read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), vector.alias("vector"))
            .where((F.size("vector") == 64) & is_finite(F.col("vector"))).select("id", whole.alias("vector")))
    found, centroids = cluster_vectors(materialize(rows), 64)
    found = materialize(found)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids.tolist()) if i in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(clusters), "cluster")      # one row a cluster
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
