"""Vector searches against brute force, and token matrices as exact round trips."""

import os

import numpy as np
import pytest
import tiktoken

from tickwise.llm import exact_search, learned_partitions, token_matrices, vector_blocks


def vectors_of(spark, values, first=0):
    return spark.createDataFrame([(first + i, v) for i, v in enumerate(values)], "id long, vector array<double>")


def brute(values, query, k):
    scores = values @ values[query]
    order = [i for i in np.lexsort((np.arange(len(values)), -scores)) if i != query][:k]
    return [(i, scores[i]) for i in order]


@pytest.mark.parametrize("spread", [0, 2])
def test_exact_search_equals_brute_force(spark, spread, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(exact_search, "LEADERS", 20)
    monkeypatch.setattr(vector_blocks, "STEP", 16)
    rng = np.random.default_rng(2)
    values = np.floor(rng.normal(size=(400, 8)) * 20 * np.exp(spread * rng.normal(size=(400, 1))))
    values[50:90] = values[7]                                   # ties
    rows = vectors_of(spark, values.tolist())
    found = exact_search.largest_inner_products(rows, rows.where("id % 50 = 0"), 5).collect()
    for query in range(0, 400, 50):
        got = sorted((r["rank"], r["id"], r["score"]) for r in found if r["query_id"] == query)
        assert [g[1:] for g in got] == brute(values, query, 5)


def test_odd_vectors_take_no_part(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 1), (100, None, 1), (200, [None, 1.0], 1), (3, [float("nan"), 1.0], 1),
                                   (4, [float("inf"), 1.0], 1), (5, [0.0, 0.0], 1), (7, [1.0, 1.0], None)],
                                  "vec_id long, embedding array<double>, score int")
    rows = vector_blocks.usable_vectors(table, "vec_id", "embedding")
    assert {r["id"] for r in rows.collect()} == {0, 5, 7}
    found = exact_search.largest_inner_products(rows, rows.where("id = 0"))
    assert [(r["rank"], r["id"], r["score"]) for r in found.collect()] == [(1, 7, 3.0), (2, 5, 0.0)]
    empty = vector_blocks.usable_vectors(table.limit(0), "vec_id", "embedding")
    assert exact_search.largest_inner_products(empty, empty).count() == 0
    assert learned_partitions.nearest_neighbours(empty, empty).count() == 0


def test_learned_partitions_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(40, 16))[rng.integers(0, 40, 2000)] + 0.5 * rng.normal(size=(2000, 16))
    rows = vectors_of(spark, values.tolist())
    found = learned_partitions.nearest_neighbours(rows, rows.where("id % 20 = 0"), 10).collect()
    hits = {(r["query_id"], r["id"]) for r in found}
    wanted = {(q, i) for q in range(0, 2000, 20) for i, _ in brute(values, q, 10)}
    assert len(hits & wanted) / len(wanted) >= 0.9
    assert all(r["score"] == pytest.approx(values[r["id"]] @ values[r["query_id"]]) for r in found)


def test_few_vectors_are_searched_whole(spark):
    rows = vectors_of(spark, [[1.0, 0.0], [1.0, 0.0], [0.5, 1.0]])
    found = learned_partitions.nearest_neighbours(rows, rows.where("id = 0"))
    assert [(r["rank"], r["id"]) for r in found.orderBy("rank").collect()] == [(1, 1), (2, 2)]


def test_token_matrices_give_the_texts_back(spark, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    texts = ["Hello, world's  end \n\n next", None, "", " lead", "trail ", "tab\tand hard　wide space", "²½ Ⅷ 12ab",
             "longer words " * 500, "a" * 300, "Hello, world's  end \n\n next", "line \n break . x"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, rows int")
    pieces = {}
    for m in token_matrices.pack_tokens(docs, ranks, row_tokens=64).collect():
        ids = np.frombuffer(m["token_ids"], "<u2").reshape(m["rows"], 64)
        for row, ends, resets, owners, offsets in zip(ids, m["cumulative_lengths"], m["position_resets"], m["doc_ids"],
                                                      m["doc_offsets"]):
            assert resets == ends[:-1] and (row[ends[-1]:] == 50256).all()
            for a, b, doc, offset in zip(ends, ends[1:], owners, offsets):
                pieces.setdefault(doc, {})[offset] = row[a:b].tolist()
    merges = {token_matrices.base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("own", pat_str=token_matrices.PATTERN, mergeable_ranks=merges, special_tokens={})
    for i, text in enumerate(texts):
        found = [token for offset in sorted(pieces.get(i, {})) for token in pieces[i][offset]]
        assert found == encoding.encode_ordinary(text or "")
    assert token_matrices.pack_tokens(docs.limit(0), ranks).count() == 0
    large = spark.createDataFrame([((1 << 53) + 1, "a"), (None, "b")], "doc_id long, text string").coalesce(1)
    (found,) = token_matrices.pack_tokens(large, ranks).collect()
    assert sorted(found["doc_ids"][0], key=str) == [(1 << 53) + 1, None]


def test_rows_are_packed_best_fit_decreasing():
    rows = token_matrices.pack_lengths(np.array([5, 9, 4, 6, 1, 10]), 10)
    assert rows == [[5], [1, 4], [3, 2], [0]]
