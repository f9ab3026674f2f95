"""Common lines, clusters and hard negatives against plain versions. All rows are made up for the tests."""

import hashlib

import duckdb
import numpy as np
import pytest

from tickwise.llm import centroids, common_lines, hard_negatives, vector_blocks

DOCS = "doc_id long, text string, n_lines string, place int, line string"


def test_common_lines_leave_all_but_the_last_document(spark):
    notice = "This notice is the same in each of the documents."
    texts = [f"own {i}\n  {notice.upper() if i % 2 else notice}\t\n\nend" for i in range(6)] + [f"{notice}\n{notice}", None, "", "\n"]
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)] + [(None, notice, "x", 1, "y")] * 2
    found = common_lines.drop_common_lines(spark.createDataFrame(rows, DOCS)).collect()
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["dropped"]) for r in found if r["doc_id"] is not None}
    assert got == {**{i: (f"own {i}\n\nend", 4, [1]) for i in range(6)}, 6: (f"{notice}\n{notice}", 2, []),
                   7: (None, 1, []), 8: ("", 1, []), 9: ("\n", 2, [])}
    assert [(r["text"], r["dropped"]) for r in found if r["doc_id"] is None] == [("", [0])] * 2
    assert common_lines.drop_common_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_of_one_id_are_one_document(spark):
    notice = "This notice is the same in each of the documents."
    rows = [(i % 4, notice, "x", 1, "y") for i in range(12)]
    assert {r["text"] for r in common_lines.drop_common_lines(spark.createDataFrame(rows, DOCS)).collect()} == {notice}


def test_common_lines_equal_their_sql(spark, data_root):
    tables = f"{data_root}/sf0.001"
    duck = duckdb.connect()
    duck.sql(f"CREATE VIEW documents AS FROM '{tables}/documents.parquet'")
    wanted = sorted(duck.sql(common_lines.COMMON_LINES_SQL).fetchall())
    assert sorted(map(tuple, common_lines.documents_without_common_lines(spark, tables).collect())) == wanted


def plain_clusters(rows, clusters, rounds, seed):
    ids, vectors = [r[0] for r in rows], np.array([r[1] for r in rows])
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), rows[i][1]))
    centres = vectors[order[:clusters]]
    for turn in range(rounds + 1):
        distance = ((vectors[:, None] - centres) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if turn < rounds:
            centres = np.array([vectors[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centre
                                for c, centre in enumerate(centres)])
    return sorted(zip(ids, nearest.tolist(), distance.min(axis=1).tolist())), centres.tolist()


@pytest.mark.parametrize("count", [600, 7])
def test_clusters_equal_a_plain_version(spark, count):
    rng = np.random.default_rng(8)
    vectors = (rng.integers(-300, 300, (12, 20))[rng.integers(0, 12, count)] + rng.integers(-40, 40, (count, 20))).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(0, vectors[0]), (count, vectors[0])]       # a repeated row and a tie
    found, centres = centroids.cluster_vectors(spark.createDataFrame(rows, "id long, vector array<long>"), 20, 10, 4)
    assert (sorted(map(tuple, found.collect())), centres.tolist()) == plain_clusters(rows, 10, 4, 2)


def test_odd_vectors_are_in_no_cluster(spark, scratch):
    good = [float(i % 3) for i in range(64)]
    rows = [(1, good), (2, good), (3, None), (4, good[:63]), (5, [None, *good[1:]]), (6, [float("nan"), *good[1:]]), (None, good)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    found = centroids.embedding_clusters(spark, scratch).collect()
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"], r["inertia"]) for r in found) == [(i, 0, 0, 0) for i in range(3)]
    spark.createDataFrame([], "vec_id long, embedding array<double>").write.parquet(f"{scratch}/none/embeddings.parquet")
    assert centroids.embedding_clusters(spark, f"{scratch}/none").count() == 0


def plain_negatives(rows, anchors, positives, negatives, low, high):
    out = []
    for anchor, label, vector in anchors:
        ranked = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            within = [r for r in ranked if r[2] != label and -low * score <= -100 * r[0] <= -high * score][:negatives]
            out += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(within, 1)]
    return sorted(out)


@pytest.mark.parametrize("sample", [50, 2])
def test_hard_negatives_equal_a_plain_version(spark, monkeypatch, sample):
    for name, value in {"BLOCK_ROWS": 90, "BATCH_ROWS": 10, "SAMPLE": sample, "TOGETHER": 7}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(6)
    vectors = rng.integers(-20, 20, (400, 10)) * (1 + rng.integers(0, 3, (400, 1)))
    vectors[40:60] = vectors[20]                                                  # ties
    vectors[61] = 0
    rows = [(i, int(i % 4) if i % 100 else 9, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([(i, n, list(map(float, v))) for i, n, v in rows], "id long, label int, vector array<double>")
    asked = frame.where("id % 20 IN (0, 1)")
    found = hard_negatives.mine_hard_negatives(frame, asked.union(asked.limit(2)), 3, 2, 50, 95)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, [r for r in rows if r[0] % 20 < 2], 3, 2, 50, 95)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), frame.limit(0)).count() == 0


def test_vectors_of_different_lengths_are_an_error(spark):
    rows = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "id long, vector array<double>")
    with pytest.raises(ValueError, match="from 1 to 2"):
        vector_blocks.common_width(rows)
