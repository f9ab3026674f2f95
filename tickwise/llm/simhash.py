"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A document's fingerprint has the majority bits of its word shingles' 64-bit hashes. Two documents are linked if
their fingerprints differ in at most ``max_bits`` bits. The fingerprint's bits are dealt to ``max_bits + 1`` blocks,
so a linked pair agrees on at least one whole block. Each block has its own vantage-point tree over the Hamming
distances of that block. By the triangle inequality a fingerprint whose distance to a vantage point is ``d`` can
only have partners within ``d - radius .. d + radius``; with ``max_bits + 1`` blocks the radius is 0 and no branch
overlaps, with fewer blocks a fingerprint also visits the shards beyond each boundary that it touches.
Every pair that meets in a shard is compared on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.words import frugal
from tickwise.session import materialize
from tickwise.sources.tables import read_table

SEED = 42
SAMPLE = 20_000          # fingerprints that shape the trees; a bounded sample
SHARD_ROWS = 2_000       # fingerprints a shard should hold
TILE_ROWS = 20_000       # beyond this a shard is compared tile by tile
HASH_ROWS = 1 << 16      # hashes whose bits are counted at once


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash of a text; 0 if it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    width = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASH_ROWS):
        part = hashes[at:at + HASH_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text, words_per_shingle: int):
    @F.arrow_udf("long")
    def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in frugal(texts):
            yield pa.array((text_fingerprint(t.as_py(), words_per_shingle) for t in part), pa.int64())
    return fingerprint(text)


def bit_blocks(count: int) -> list[int]:
    """Masks that deal the 64 bits to ``count`` blocks."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def build_tree(values: np.ndarray, mask: int, leaf: int, names, rng) -> tuple | int:
    """Split by distance to a vantage point at the median until ``leaf`` values or no split is left.

    An inner node is ``(vantage, bound, near, far)``; a leaf is its shard number.
    """
    if len(values) > leaf:
        best = None
        for vantage in rng.choice(values, 8):
            away = np.bitwise_count((values ^ vantage) & np.uint64(mask))
            bound = int(np.median(away))
            bound -= bound == away.max()
            near = away <= bound
            spread = min(near.sum(), len(values) - near.sum())
            if spread and (best is None or spread > best[0]):
                best = spread, int(vantage), bound, near
        if best:
            _, vantage, bound, near = best
            return (vantage, bound, build_tree(values[near], mask, leaf, names, rng),
                    build_tree(values[~near], mask, leaf, names, rng))
    return next(names)


def visited_shards(tree, values: np.ndarray, rows: np.ndarray, mask: int, radius: int):
    """Yield ``(shard, rows)``: the rows that a search within ``radius`` has to look for in each shard."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    vantage, bound, near, far = tree
    away = np.bitwise_count((values[rows] ^ np.uint64(vantage)) & np.uint64(mask)).astype(np.int16)
    yield from visited_shards(near, values, rows[away - radius <= bound], mask, radius)
    yield from visited_shards(far, values, rows[away + radius > bound], mask, radius)


def linked_groups(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each value the index of a representative of its group under links of at most ``max_bits`` bits."""
    group = np.full(len(values), -1)
    left = np.arange(len(values))
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        group[root] = root
        while queue and len(left):
            close = np.bitwise_count(values[left] ^ values[queue.pop()]) <= max_bits
            if close.any():
                found = left[close]
                group[found] = root
                queue.extend(found.tolist())
                left = left[~close]
    return group


def fingerprint_links(prints: DataFrame, max_bits: int, blocks: int | None = None) -> DataFrame:
    """Links ``a, b`` that join all rows of ``prints(fingerprint, node)`` within ``max_bits`` bits of each other.

    Fingerprints are distinct. Of the pairs in a dense group only as many links come out as keep it joined.
    """
    blocks = blocks or max_bits + 1
    radius, masks = max_bits // blocks, bit_blocks(blocks)
    total = prints.count()
    sample = prints.select("fingerprint").sample(min(1.0, SAMPLE / max(total, 1)), seed=SEED).limit(2 * SAMPLE)
    values = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    leaf = max(1, SHARD_ROWS * len(values) // max(total, 1))
    names, rng = iter(range(1 << 62)), np.random.default_rng(SEED)
    trees = [build_tree(values, mask, leaf, names, rng) for mask in masks]

    def route(batches):
        for batch in batches:
            keys = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for tree, mask in zip(trees, masks):
                for shard, rows in visited_shards(tree, keys, np.arange(len(keys)), mask, radius):
                    yield batch.iloc[rows].assign(shard=shard)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        group = linked_groups(rows["fingerprint"].to_numpy(np.int64).view(np.uint64), max_bits)
        joined = group != np.arange(len(group))
        return pd.DataFrame({"a": nodes[joined], "b": nodes[group[joined]]})

    routed = prints.mapInPandas(route, "fingerprint long, node long, shard long")
    tiles = F.ceil(F.col("rows") / TILE_ROWS).cast("int")
    crowded = routed.groupBy("shard").agg(F.count("*").alias("rows")).where(F.col("rows") > TILE_ROWS)
    # A crowded shard is cut to tiles, and each two of them are compared in a task of their own.
    tile, other = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"), F.col("other")
    placed = (routed.join(crowded.select("shard", tiles.alias("tiles")), "shard", "left")
              .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .withColumn("low", F.least(tile, other)).withColumn("high", F.greatest(tile, other)))
    return placed.groupBy("shard", "low", "high").applyInPandas(search, "a long, b long")


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4,
                       max_bits: int = 4) -> DataFrame:
    """Columns ``id_col, fingerprint`` (long) and ``component_id``, the smallest id reachable over links.

    One row per input row. NULL and wordless texts have fingerprint 0 and are linked like any other; a text of
    fewer words than a shingle is one shingle. Rows without an id join groups like any other but
    never name them; a group without any id has none. Other columns of ``docs`` are not read.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                         .select("id", fingerprint_column(F.col("text"), words_per_shingle).alias("fingerprint")))
    return fingerprint_components(prints, max_bits).withColumnRenamed("id", id_col)


def fingerprint_components(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints(id, fingerprint)`` with ``component_id``, the smallest id reachable over links of ``max_bits`` bits."""
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    groups = connected_components(fingerprint_links(firsts.select("fingerprint", F.col("fingerprint").alias("node")), max_bits))
    grouped = materialize(firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                          .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(grouped.join(names, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("id", "fingerprint", "component_id"))


def near_duplicate_components(spark, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint as hexadecimal digits and its near-duplicate group."""
    found = simhash_components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate group: of the smallest id, then the smallest hash of the text.

    Rows without an id come last in their group, and link texts like any other. Exact repeats of a row are one document.
    """
    keyed = (docs.withColumn("__rank", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
             .withColumn("__version", F.xxhash64("text")))
    prints = materialize(keyed.select("__rank", "__version", fingerprint_column(F.col("text"), 4).alias("fingerprint")))
    nodes = materialize(prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct())
    groups = connected_components(fingerprint_links(nodes, 4)).withColumnRenamed("node", "fingerprint")
    kept = (prints.join(groups, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint"))
            .agg(F.min(F.struct("__rank", "__version")).alias("first")).select("first.*"))
    return (keyed.join(kept, ["__rank", "__version"], "left_semi").dropDuplicates(["__rank", "__version"])
            .select(*docs.columns))
