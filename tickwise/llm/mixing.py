"""Mixing of sources to target weights.

Every source is one stream of words, cut into blocks of fixed length. The mix is a row of output shards of equal size.
For every shard a multinomial draw says how many blocks it takes of each source. A source's draws are numbered through,
and each number leads to a block by a pseudorandom permutation of the source's blocks, a new one for every pass over
them. Draws beyond a source's quota go to sources that were drawn too rarely, so quotas are met exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import word_count, word_slice
from tickwise.session import materialize
from tickwise.sources.tables import read_table

WEIGHTS, TOTAL, LIMIT = (3, 1, 2), 1.5, 2.0
BLOCK_WORDS = 128
TEXT_BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096      # blocks of an output shard
BUCKET_ROWS = 20_000     # documents whose places in the stream are found in one task
PAGE = 1 << 16           # draws turned into blocks at once
TASK_SLOTS = 1 << 21     # slots that one task fills


def source_targets(sizes: dict, weights=WEIGHTS, total: float = TOTAL, limit: float = LIMIT) -> dict:
    """Words to take per source. Sources in code point order, None last, have ``weights`` in turn and share ``total``
    times all words. A target stops at ``limit`` times the source's words; the others share what is left over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_, left = {}, list(order), total * sum(sizes.values())
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * share > limit * sizes[s]]
        if not full:
            return targets | {s: weight[s] * share for s in open_}
        targets |= {s: limit * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def permuted(index: np.ndarray, size: int, key: np.ndarray) -> np.ndarray:
    """Place of each index in a pseudorandom permutation of ``range(size)``; one permutation per key.

    A four-round Feistel network permutes the next larger power of four; places outside the range are sent on
    until they fall inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn * 7919)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def word_places(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Where each document's words begin in its source's stream: documents in order of a hash bucket and id."""
    buckets = max(1, docs.count() // BUCKET_ROWS)
    unnamed = F.when(F.col("doc_id").isNull(), F.col("version"))
    placed = (docs.join(F.broadcast(sources), docs["source"].eqNullSafe(sources["name"])).drop("name")
              .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size", unnamed), F.lit(buckets))))
    sums = placed.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
    before = sums.select("number", "bucket", F.expr("sum(words) over (partition by number order by bucket) - words")
                         .alias("before"))
    inside = F.expr("sum(size) over (partition by number, bucket order by doc_id, size, version rows unbounded preceding) - size")
    return (placed.withColumn("inside", inside).join(before, ["number", "bucket"])
            .withColumn("begin", F.col("before") + F.col("inside")).drop("bucket", "before", "inside"))


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, weights=WEIGHTS, total: float = TOTAL,
                limit: float = LIMIT, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs(doc_id, source, size, version)``; returns the documents with their source's size and target, and the pieces.

    ``version``, which may be left out, is a hash of the text that tells documents without an id apart.
    A piece is ``shard, slot, pass, doc_id, version, source, size, start, words``: words of a document that a slot of an output
    shard takes; ``pass`` counts the uses of its block from 0. The result depends on the rows and the seed alone.
    Sources are few. Equal rows are one document; a NULL source is a source; documents of size 0 have no pieces.
    """
    if "version" not in docs.columns:
        docs = docs.withColumn("version", F.lit(0).cast("long"))
    docs = materialize(docs.distinct())
    sizes = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum("size")).collect()}
    targets = source_targets(sizes, weights, total, limit)
    names = list(targets)
    words = np.array([sizes[s] for s in names], np.int64)
    blocks = -(-words // block_words)
    quota = np.array([round(targets[s] * b / w) if w else 0 for s, b, w in zip(names, blocks, words)], np.int64)
    spark = docs.sparkSession
    sources = spark.createDataFrame([(s, i, int(sizes[s]), float(targets[s])) for i, s in enumerate(names)],
                                    "name string, number int, source_size long, target double")
    placed = materialize(word_places(docs, sources))
    if not quota.sum():
        return placed, placed.limit(0).selectExpr("0L shard", "0L slot", "0 pass", "doc_id", "version", "source", "size", "0L start",
                                                  "0L words")
    slots, chances = int(quota.sum()), quota / quota.sum()
    shards = -(-slots // SHARD_BLOCKS)

    def draw(batches):
        for batch in batches:
            counts = [np.random.default_rng([seed, int(k)]).multinomial(min(SHARD_BLOCKS, slots - k * SHARD_BLOCKS), chances)
                      for k in batch["id"]]
            yield pd.DataFrame({"shard": np.repeat(batch["id"].to_numpy(), len(names)),
                                "number": np.tile(np.arange(len(names), dtype=np.int32), len(batch)),
                                "draws": np.concatenate(counts)})

    draws = materialize(spark.range(shards).mapInPandas(draw, "shard long, number int, draws long")
                        .withColumn("first", F.expr("sum(draws) over (partition by number order by shard) - draws")))
    drawn = np.zeros(len(names), np.int64)
    for number, count in draws.groupBy("number").agg(F.sum("draws")).collect():
        drawn[number] = count
    over, short = np.maximum(drawn - quota, 0), np.maximum(quota - drawn, 0)
    over_from, short_to = np.cumsum(over) - over, np.cumsum(short)

    def to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            for at in range(0, row.draws, PAGE):
                index = row.first + np.arange(at, min(at + PAGE, row.draws))
                number, slot = np.full(len(index), row.number), np.arange(at, at + len(index))
                if (extra := index >= quota[row.number]).any():
                    spare = index[extra] - quota[row.number] + over_from[row.number]
                    number[extra] = np.searchsorted(short_to, spare, side="right")
                    index[extra] = spare - (short_to - short)[number[extra]] + drawn[number[extra]]
                turn, block = index // blocks[number], np.zeros(len(index), np.int64)
                for n in np.unique(number):
                    own = number == n
                    key = (turn[own] * 1_000_003 + n * 8191 + seed).astype(np.uint64)
                    block[own] = permuted(index[own] % blocks[n], int(blocks[n]), key)
                yield pd.DataFrame({"shard": row.shard, "slot": slot + row.number * SHARD_BLOCKS, "pass": turn,
                                    "number": number, "block": block})

    # Each draw becomes many slots, so the small table of draws is dealt to all cores first, and the slots are not
    # broadcast on the strength of its size.
    tasks = min(shards * len(names), max(spark.sparkContext.defaultParallelism, slots // TASK_SLOTS))
    taken = (draws.where("draws > 0").repartition(tasks, "shard", "number")
             .mapInPandas(to_blocks, "shard long, slot long, pass int, number int, block long"))
    last = (F.col("begin") + F.col("size") - 1) / block_words
    held = placed.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor(last))))
    start = F.greatest(F.lit(0), F.col("block") * block_words - F.col("begin"))
    end = F.least("size", (F.col("block") + 1) * block_words - F.col("begin"))
    pieces = (taken.hint("merge").join(held, ["number", "block"])
              .select("shard", "slot", "pass", "doc_id", "version", "source", "size", start.alias("start"),
                      (end - start).alias("words")))
    return placed, pieces


def mixed_word_counts(spark, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside the size and target of its source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                                             F.xxhash64("text").alias("version"))
    # Rows given twice are two documents.
    copy = F.expr("row_number() over (partition by doc_id, source, size, version order by version)")
    docs = docs.withColumn("copy", copy).withColumn(
        "version", F.when(F.col("copy") > 1, F.xxhash64("version", "copy")).otherwise(F.col("version"))).drop("copy")
    placed, pieces = mix_sources(docs)
    key = ["doc_id", "version", "source", "size"]
    taken = pieces.groupBy(key).agg(F.sum("words").alias("taken")).withColumnsRenamed({c: f"__{c}" for c in key})
    return (placed.join(taken, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in key], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mix_documents(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix as documents: of each one the stretches that were taken, once more for a second pass.

    Documents without words are in no mix and stay out.
    """
    sized = docs.withColumn("__size", word_count(F.col("text"))).withColumn("__version", F.xxhash64("text"))
    _, pieces = mix_sources(sized.select("doc_id", "source", F.col("__size").alias("size"),
                                         F.col("__version").alias("version")), TEXT_BLOCK_WORDS)
    by_place = "partition by doc_id, version, source, size, pass order by start"
    begins = F.expr(f"CASE WHEN start = lag(start + words) over ({by_place}) THEN 0 ELSE 1 END")
    stretches = (pieces.withColumn("begins", begins).withColumn("stretch", F.expr(f"sum(begins) over ({by_place})"))
                 .groupBy("doc_id", "version", "source", "size", "pass", "stretch")
                 .agg(F.min("start").alias("__start"), F.sum("words").alias("__words"))
                 .select(F.col("doc_id").alias("__doc"), F.col("source").alias("__source"), F.col("size").alias("__all"),
                         F.col("version").alias("__text"), "__start", "__words"))
    same = (F.col("doc_id").eqNullSafe(F.col("__doc")) & F.col("source").eqNullSafe(F.col("__source"))
            & (F.col("__size") == F.col("__all")) & (F.col("__version") == F.col("__text")))
    part = F.when(F.col("__words") == F.col("__size"), F.col("text")).otherwise(
        word_slice(F.col("text"), F.col("__start"), F.col("__words")))
    return (sized.join(stretches, same).withColumn("text", part)
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))
