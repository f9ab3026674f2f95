"""Hard negatives: rows of another label that score close to, but clearly below, an anchor's best rows of its own label.

All rows above a score are found by a threshold join over an inverted index. Dimensions come by descending energy, in
small groups. The index of a dimension leaves out the rows whose components from there on are too short to lift any
query over its threshold by themselves. Scores are added up dimension by dimension; a row is given up once its score so far
and the lengths of what remains can't reach a threshold, and the others are scored in full. Each query starts with a
high threshold, which is lowered until its windows are filled or searched to their lower ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.vector_blocks import as_lists, as_matrix, common_width, is_finite
from tickwise.session import materialize
from tickwise.sources.tables import read_table

POSITIVES, NEGATIVES = 5, 3
LOW, HIGH = 50, 95       # a negative's score in percent of its positive's
SAMPLE = 4_096           # rows that give each window a first lower end; a bounded number
BLOCK_ROWS = 8_192       # rows of an index
BATCH_ROWS = 16_384      # queries sent to an index at once
TOGETHER = 512           # queries that share one pass over an index
GROUP = 16               # dimensions added up at once
DEPTHS = 0.125, 0.25, 0.5, 1.0   # parts of a window that are searched in turn
SLACK = 1e-9
ROUNDING = 2e-5          # relative error allowed for in sums of single precision


class SuffixIndex:
    """Inverted index of vectors for scores that reach ``floor`` times the length of the query.

    Rows are sorted by the number of groups of dimensions that they are listed under, so each list is a run of rows.
    """

    def __init__(self, vectors: np.ndarray, order: np.ndarray, floor: float):
        turned = vectors[:, order]
        tails = tail_lengths(turned)
        listed = (tails[:, :-1] * (1 + SLACK) >= floor).sum(axis=1)
        self.rows = np.argsort(-listed, kind="stable")
        self.rows = self.rows[:np.count_nonzero(listed)]
        self.order, self.listed, self.tails = order, listed[self.rows], tails[self.rows]
        self.parts = turned[self.rows].astype(np.float32)
        self.longest = tails[:, 0].max(initial=0)

    def hopes(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score that each row can have at most, and the rows; without rows that reach no query's ``least``."""
        turned = queries[:, self.order]
        tails, turned = tail_lengths(turned).astype(np.float32), turned.astype(np.float32)
        rows, listed, left, parts = self.rows, self.listed, self.tails, self.parts
        hope = np.zeros((len(queries), len(rows)), np.float32)
        groups = tails.shape[1] - 1
        for group in range(groups):
            size, part = np.searchsorted(-listed, -group), slice(group * GROUP, (group + 1) * GROUP)
            hope[:, :size] += turned[:, part] @ parts[:size, part].T
            if group == groups // 2:
                # What a row still lacks is bounded by the lengths of what remains.
                reach = (hope - (least - self.slack(tails[:, 0]))[:, None]).max(axis=0, initial=-np.inf)
                kept = reach + tails[:, group + 1].max(initial=0) * left[:, group + 1] >= 0
                if 2 * kept.sum() < len(kept):
                    rows, listed, left, parts, hope = rows[kept], listed[kept], left[kept], parts[kept], hope[:, kept]
        size = np.searchsorted(-listed, -groups, side="right")          # rows listed under all groups lack nothing
        hope[:, size:] += tails[:, listed[size:]] * left[np.arange(size, len(left)), listed[size:]]
        hope += self.slack(tails[:, 0])[:, None]
        return hope, rows

    def slack(self, lengths: np.ndarray) -> np.ndarray:
        return (ROUNDING * (1 + lengths * self.longest)).astype(np.float32)


def tail_lengths(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector from each group of dimensions on, and 0 at the end."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1][:, ::GROUP]
    return np.sqrt(np.hstack([squares, np.zeros((len(vectors), 1))]))


def first_of_each(query: np.ndarray, wanted: int) -> np.ndarray:
    """Marks the first ``wanted`` entries of each run of equal numbers."""
    return np.arange(len(query)) - np.searchsorted(query, query) < wanted


def fill_windows(ids, labels, vectors, query_ids, query_labels, queries, low, high, wanted: int, same: bool, order):
    """``query, window, row, score``: of each query's windows ``low .. high`` the ``wanted`` best rows by score, then id.

    Rows have the query's label if ``same``, another one if not, and never its id. Windows are columns of ``low`` and
    ``high``; one with ``low`` above ``high`` is empty.
    """
    out = []
    lengths = np.linalg.norm(queries, axis=1)
    reach = np.where(low <= high, low, np.inf).min(axis=1)
    floor = max(0.0, float((reach / np.maximum(lengths, SLACK)).min(initial=np.inf)))
    index = SuffixIndex(vectors, order, floor if np.isfinite(floor) else 0.0)
    for at in range(0, len(queries), TOGETHER):
        open_ = at + np.flatnonzero(np.isfinite(reach[at:at + TOGETHER]))
        unfilled = low[open_] <= high[open_]
        hope, rows = index.hopes(queries[open_], reach[open_])
        for depth in DEPTHS:
            if not len(open_):
                break
            ends = np.where(depth == 1, low[open_], high[open_] - (high[open_] - low[open_]) * depth)
            least = np.where(unfilled, ends, np.inf).min(axis=1)
            query, row = np.divmod(np.flatnonzero(hope >= least[:, None].astype(np.float32)), max(1, len(rows)))
            row = rows[row]
            score = (queries[open_[query]] * vectors[row]).sum(axis=1)
            fits = ((score >= least[query]) & ((labels[row] == query_labels[open_[query]]) == same)
                    & (ids[row] != query_ids[open_[query]]))
            query, row, score = query[fits], row[fits], score[fits]
            by = np.lexsort((ids[row], -score, query))
            query, row, score = query[by], row[by], score[by]
            found = []
            for window in range(low.shape[1]):
                inside = (score >= low[open_[query], window]) & (score <= high[open_[query], window])
                inside[inside] = first_of_each(query[inside], wanted)
                found.append((query[inside], row[inside], score[inside]))
                count = np.bincount(query[inside], minlength=len(open_))
                unfilled[:, window] &= (count < wanted) & (least > low[open_, window])
            done = ~unfilled.any(axis=1)
            for window, (query, row, score) in enumerate(found):
                ready = done[query]
                out.append((open_[query[ready]], np.full(ready.sum(), window), row[ready], score[ready]))
            if done.any():
                open_, unfilled, hope = open_[~done], unfilled[~done], hope[~done]
    return [np.concatenate(part) for part in zip(*out)] if out else [np.zeros(0, int)] * 3 + [np.zeros(0)]


def search_windows(rows: DataFrame, queries: DataFrame, width: int, wanted: int, same: bool, sample, count: int) -> DataFrame:
    """``query_id, window, rank, id, score`` of the ``wanted`` best of ``rows(id, label, vector)`` in each window of
    ``queries(id, label, vector, low, high)``, whose last two columns are arrays."""
    ids, labels, vectors = sample
    order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
    windows = lambda table, name: as_matrix(table[name], len(table[name][0]) if len(table) else 1)

    def raise_ends(batches):
        """A window's best rows in the sample are a lower end for its best rows in the table."""
        for batch in batches:
            low, high = windows(batch, "low").copy(), windows(batch, "high")
            for at in range(0, len(low), TOGETHER):
                part = slice(at, at + TOGETHER)
                score = as_matrix(batch["vector"], width)[part] @ vectors.T
                fits = (((labels == batch["label"].to_numpy()[part, None]) == same)
                        & (ids != batch["id"].to_numpy()[part, None]))
                for window in range(low.shape[1]):
                    inside = fits & (score >= low[part, window, None]) & (score <= high[part, window, None])
                    if score.shape[1] >= wanted:
                        best = np.partition(np.where(inside, score, -np.inf), -wanted, axis=1)[:, -wanted]
                        low[part, window] = np.maximum(low[part, window], best)
            yield batch.set_column(batch.schema.get_field_index("low"), "low", as_lists(low))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "window", "id", "score"]
        if not len(block) or not len(asked):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.float64())], names=names)
        own, theirs = ([t["id"].to_numpy(), t["label"].to_numpy(), as_matrix(t["vector"], width)] for t in (block, asked))
        query, window, row, score = fill_windows(*own, *theirs, windows(asked, "low"), windows(asked, "high"), wanted, same, order)
        return pa.table([theirs[0][query], window.astype(np.int32), own[0][row], score], names=names)

    blocks, batches = -(-count // BLOCK_ROWS), max(1, -(-queries.count() // BATCH_ROWS))
    sent = (queries.mapInArrow(raise_ends, queries.schema).withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    dealt = (rows.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int"))
             .withColumn("batch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(batches - 1).cast("long")))))
    found = (dealt.groupBy("block", "batch").cogroup(sent.groupBy("block", "batch"))
             .applyInArrow(search, "query_id long, window int, id long, score double"))
    best = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        low: int = LOW, high: int = HIGH) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each of ``anchors``.

    ``rows`` and ``anchors`` have ``id, label, vector``: a long, an int, and whole numbers as doubles, none NULL
    and all of one length. A score is an inner product, exact up to 2 to the power of 53; higher ones come first, ties by smaller id. An anchor's positives
    are the ``positives`` best other rows of its label. A pair's negatives are the ``negatives`` best rows of other
    labels that score from ``low`` to ``high`` percent of the positive. Pairs without negatives have no rows. A repeated
    anchor is one anchor; other repeated rows count each.
    """
    rows = materialize(rows.select("id", "label", "vector"))
    anchors = materialize(anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    count, width = rows.count(), common_width(rows)
    if not count:
        return rows.selectExpr("id anchor_id", "id positive_id", "1 rank", "id negative_id", "0L positive_score", "0L negative_score")
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    sample = (np.array([r["id"] for r in drawn]), np.array([r["label"] for r in drawn]),
              np.array([r["vector"] for r in drawn]).reshape(-1, width))
    longest = F.lit(rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()[0]) + 1
    reach = F.ceil(F.sqrt(longest * (F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) + 1)))
    ends = {"low": F.array(-reach.cast("double")), "high": F.array(reach.cast("double"))}
    best = materialize(search_windows(rows, anchors.withColumns(ends), width, positives, True, sample, count))

    pairs = best.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("pairs"))
    # Anchors with fewer positives get empty windows, so that all have the same number.
    score = lambda i: F.get("pairs", F.lit(i))["score"]
    window = lambda percent, round_, none: F.array(*(F.coalesce(round_(score(i) * percent / 100).cast("double"), F.lit(none))
                                                     for i in range(positives)))
    asked = materialize(anchors.join(pairs, F.col("id") == F.col("query_id"))
                        .select("id", "label", "vector", window(low, F.ceil, 1.0).alias("low"), window(high, F.floor, 0.0).alias("high")))
    found = search_windows(rows, asked, width, negatives, False, sample, count)
    named = best.select(F.col("query_id").alias("anchor_id"), F.col("id").alias("positive_id"), (F.col("rank") - 1).alias("window"),
                        F.col("score").cast("long").alias("positive_score"))
    return (found.withColumnsRenamed({"query_id": "anchor_id", "id": "negative_id"}).join(named, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    F.col("score").cast("long").alias("negative_score")))


def embedding_hard_negatives(spark, tables_dir: str) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth embedding, in steps of 1/256.

    Of every seventh embedding the label moves on by one, which stands for wrong labels.
    """
    vector = F.col("embedding").cast("array<double>")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), vector.alias("vector"))
    rows = table.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector"))).select(
        "id", "label", F.transform("vector", lambda x: F.floor(x * 256).cast("double")).alias("vector"))
    return mine_hard_negatives(rows, rows.where("id % 50 = 0"))
