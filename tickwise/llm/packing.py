"""Best-fit packing of documents into bins of fixed capacity, with conflicts.

Open bins are kept in order of the room they have left. A document goes to the tightest bin that is large enough and
compatible: the search starts at the smallest sufficient room and continues to the next bin as long as a bin's bitmaps
show a conflict. A bin holds one document of a duplicate cluster and at most ``per_source`` of a source.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import WORD, word_chunks, word_count
from tickwise.sources.tables import read_table

CAPACITY = 2048          # words of a bin
PER_SOURCE = 4
GROUP_ROWS = 4_000       # documents that are packed together in one task


def pack(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[tuple[int, int]]:
    """Bin and offset of each document, largest first, ties in the given order."""
    bit: dict = {}
    one = lambda kind, name: 1 << bit.setdefault((kind, name), len(bit))
    repeated = {c for c, n in pd.Series(clusters, dtype=object).value_counts().items() if n > 1}
    rooms: list[tuple[int, int]] = []           # (room left, bin), in order
    held: list[list[int]] = []                  # per bin: clusters, then sources held once, twice, ...
    places = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        source, cluster = one("source", sources[i]), one("cluster", clusters[i]) if clusters[i] in repeated else 0
        at = bisect_left(rooms, (sizes[i], -1))
        while at < len(rooms) and (held[rooms[at][1]][0] & cluster or held[rooms[at][1]][per_source] & source):
            at += 1
        room, number = rooms.pop(at) if at < len(rooms) else (capacity, len(held))
        if number == len(held):
            held.append([0] * (per_source + 1))
        bitmaps = held[number]
        bitmaps[0] |= cluster
        bitmaps[next(k for k in range(1, per_source + 1) if not bitmaps[k] & source)] |= source
        places[i] = number, capacity - room
        if room > sizes[i]:
            insort(rooms, (room - sizes[i], number))
    return places


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """Pack ``docs(doc_id, size, source, cluster)``; one row ``doc_id, start, words, bin_id, position`` per piece,
    with its ``text`` if ``docs`` has that column.

    A document longer than a bin is cut: whole bins first, then its rest, which is packed with the others. Documents
    are packed in groups dealt by hash, so bins are the same on every run. Documents of size 0 take no room but have a
    bin. NULL sources are one source; a NULL cluster conflicts with nothing. Equal rows are packed each.
    """
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    if "text" in docs.columns:
        # Only texts that are cut travel to Python, where each is split once.
        parts = F.coalesce(word_chunks(F.when(F.col("size") > capacity, F.col("text")), capacity), F.array("text"))
        cut = docs.select("doc_id", "size", "source", "cluster", F.posexplode(parts).alias("part", "text"))
    else:
        cut = docs.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(F.floor((F.col("size") - 1) / capacity), F.lit(0)))))
    pieces = (cut.withColumn("start", (F.col("part") * F.lit(capacity)).cast("long")).drop("part")
              .withColumn("words", F.least(F.lit(capacity), F.col("size") - F.col("start")).cast("long"))
              .withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "size"), F.lit(groups))))
    columns = {c: "long" for c in ("doc_id", "start", "words", "bin_id", "position")} | {"text": "string"}
    columns = {c: kind for c, kind in columns.items() if c != "text" or c in docs.columns}

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, [("doc_id", "ascending"), ("start", "ascending")]))
        clusters = [("none", i) if c is None else c for i, c in enumerate(rows["cluster"].to_pylist())]
        placed = pack(rows["words"].to_pylist(), rows["source"].to_pylist(), clusters, capacity, per_source)
        first = rows["group"][0].as_py() << 32
        return (rows.append_column("bin_id", pa.array([first + b for b, _ in placed], pa.int64()))
                .append_column("position", pa.array([p for _, p in placed], pa.int64())).select([*columns]))

    return pieces.groupBy("group").applyInArrow(place, ", ".join(f"{c} {kind}" for c, kind in columns.items()))


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """The bin of every document, exact copies apart from each other whatever their case and white space."""
    text = F.col("text")
    cluster = F.xxhash64(F.lower(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", word_count(text).alias("size"), "source", F.when(text.rlike(WORD), cluster).alias("cluster"))
    return pack_documents(docs)


def pack_mixed(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bins of a mix with the text of each piece. Parts of one document, or the same one twice, share no bin."""
    sized = docs.select("doc_id", word_count(F.col("text")).alias("size"), "source", F.col("doc_id").alias("cluster"), "text")
    return pack_documents(sized)
