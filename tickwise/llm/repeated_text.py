"""Removal of passages that an earlier document already holds, wherever they start and end.

A passage is a run of ``min_words`` words or more. Letter case and white space don't count; in scripts written without
spaces every character is a word. Of every passage the earliest occurrence (smallest id, then position) stays, and the
words of all later ones go. So nothing goes that no earlier text holds.

The lines of a text are normalised, joined and cut to short units at places that the words themselves decide, so that any
``min_words`` words in a row hold a whole unit. The digests of units and of their surroundings are grouped over all
documents: the earliest occurrence keeps both, all later ones lose them. Only where a unit has several surroundings, as at
the ends of a copied passage, every run of ``min_words`` words around it is looked up by itself, once for each kind of
surroundings, so that a passage is followed to its last word.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.crowded_keys import join_crowded
from tickwise.llm.words import frugal
from tickwise.session import materialize
from tickwise.sources.tables import read_table

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
SPACELESS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{SPACELESS}]|[^\s{SPACELESS}]+")
#: By code point: 1 for white space, 2 for a character that is a word, 0 for others.
KINDS = np.array([1 if chr(c).isspace() else 2 if re.match(f"[{SPACELESS}]", chr(c)) else 0 for c in range(0x10000)], np.uint8)
MIN_WORDS = 25
UNIT_WORDS = 8
BASES = 0x9E3779B97F4A7C13, 0xC2B2AE3D27D4EB4B
NO_ID = 1 << 62       # ranks of rows without an id begin here
TEXTS = 100         # texts whose digests are held at once
WHOLE = -1          # stands for all windows of a text


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word."""
    return placed_words((text or "").lower())[0]


def placed_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, from the sums of its characters times powers of a base, and the place of its first one."""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    kind = KINDS[np.minimum(chars, len(KINDS) - 1)]
    kind[(chars >= 0x20000) & (chars <= 0x3FFFF)] = 2
    begins = kind == 2
    begins[1:] |= kind[:-1] > 0
    begins[:1] = True
    inside = kind != 1
    chars, starts, first = chars[inside], np.flatnonzero(begins[inside]), np.flatnonzero(begins & inside)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    lengths = np.diff(starts, append=len(chars))
    place = np.arange(len(chars)) - np.repeat(starts, lengths)
    parts = np.multiply.accumulate(np.full(lengths.max(), BASES[0], np.uint64))[place] * (chars + np.uint64(1))
    hashes = np.add.reduceat(parts, starts)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(BASES[1])
    return hashes ^ (hashes >> np.uint64(29)), first


def window_digests(hashes: np.ndarray, size: int, base: int) -> np.ndarray:
    """A 64-bit digest of every ``size`` words in a row: differences of running sums, divided by the power they begin with."""
    count = max(0, len(hashes) - size + 1)
    powers, inverse = (np.multiply.accumulate(np.full(len(hashes), b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
    digests = (sums[size:size + count] - sums[:count]) * inverse[:count]
    return (digests ^ (digests >> np.uint64(31))) * np.uint64(BASES[0])


def window_units(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window the position of its unit, and the digests of all words in a row that could be one.

    The unit of a window is the one with the smallest digest in it, so equal windows have equal units.
    """
    size = min(UNIT_WORDS, min_words)
    digests, width = window_digests(hashes, size, BASES[0]), min_words - size + 1
    if len(digests) < width:
        return np.zeros(0, np.int64), digests
    least = np.lib.stride_tricks.sliding_window_view(digests, width).argmin(axis=1)
    return least + np.arange(len(least)), digests


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row, from those of half as many."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[:len(values) - width + size], values[width - size:]) if size < width else values


def text_units(texts: list[str | None], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, position and digest of the different units of all texts, and a digest of all words that share a window with each.

    Units that come again within a window's length, as in "la la la", have surroundings that equal no others.
    """
    texts = [(text or "").lower() for text in texts]
    hashes, first = placed_words("\n".join(texts))
    owner = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), first, side="right")
    size = min(UNIT_WORDS, min_words)
    reach = min_words - size
    # All texts in one row, with room between them that no window crosses.
    begins = np.searchsorted(owner, np.arange(len(texts))) + reach * np.arange(1, len(texts) + 1)
    place = np.arange(len(hashes)) + reach * (owner + 1)
    words = np.zeros(len(hashes) + reach * (len(texts) + 1) + min_words, np.uint64)
    text = np.full(len(words), -1)
    words[place], text[place] = hashes, owner
    same = lambda width: (text[:len(text) - width + 1] == text[width - 1:]) & (text[:len(text) - width + 1] >= 0)
    digests = np.where(same(size), window_digests(words, size, BASES[0]), np.uint64((1 << 64) - 1))
    least = np.where(same(min_words), sliding(np.minimum, digests, reach + 1), np.uint64(0))
    edge = np.zeros(reach, np.uint64)
    chosen = sliding(np.maximum, np.concatenate([edge, least, edge]), reach + 1) == digests
    at = np.flatnonzero(chosen & same(size))
    own, around = digests[at], window_digests(words, min_words + reach, BASES[1])[at - reach]
    order = np.lexsort((at, own))
    again = np.flatnonzero((own[order][1:] == own[order][:-1]) & (np.diff(at[order]) < min_words))
    near, inside = np.union1d(order[again], order[again + 1]), at - begins[text[at]]
    around[near] += (inside[near] + 1).astype(np.uint64)
    return text[at], inside.astype(np.int32), own.view(np.int64), around.view(np.int64)


def unit_rows(min_words: int, placed: bool):
    """For ``mapInArrow``: the digest of every unit, with its text, position and surroundings if ``placed``."""
    def rows(batches):
        for batch in (b.slice(at, TEXTS) for b in frugal(batches) for at in range(0, b.num_rows, TEXTS)):
            text, at, unit, around = text_units(batch["text"].to_pylist(), min_words)
            keys = [batch[name].take(pa.array(text)) for name in ("__rank", "__version")] if placed else []
            yield pa.record_batch([*keys, at, unit, around] if placed else [unit],
                                  names=["rank", "version", "at", "unit", "around"] if placed else ["unit"])
    return rows


def text_windows(text: str, units: list[int], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and 128-bit digests of the windows whose unit is at one of the given positions."""
    hashes = word_hashes(text)
    at = np.flatnonzero(np.isin(window_units(hashes, min_words)[0], units))
    return at.astype(np.int32), *(window_digests(hashes, min_words, base)[at].view(np.int64) for base in BASES)


def repeated_spans(text: str, windows, units, min_words: int) -> list[tuple[int, int]]:
    """Character spans of the words in the given windows and in all windows of the given units, by their positions.

    White space after a word belongs to it.
    """
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    last, reach = len(starts) - 1 - min_words, min_words - min(UNIT_WORDS, min_words)
    around = {at for unit in units for at in range(max(0, unit - reach), min(unit, last) + 1)}
    windows, runs = range(last + 1) if WHOLE in windows else sorted(around.union(windows)), []
    for at in windows:
        if runs and at <= runs[-1][1]:
            runs[-1][1] = at + min_words
        else:
            runs.append([at, at + min_words])
    return [(starts[a] if a else 0, starts[b]) for a, b in runs]


def digest_rows(find, inputs: list[str], names: list[str]):
    """For ``mapInArrow``: ``rank``, ``version`` and the columns ``names`` that ``find`` makes of each row's ``inputs``."""
    def rows(batches):
        for batch in (b.slice(at, TEXTS) for b in frugal(batches) for at in range(0, b.num_rows, TEXTS)):
            found = [find(*row) for row in zip(*(batch[name].to_pylist() for name in inputs))]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            yield pa.record_batch([batch["__rank"].take(row), batch["__version"].take(row),
                                   *(pa.array(np.concatenate(part)) for part in zip(*found))],
                                  names=["rank", "version", *names])
    return rows


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col`` and listed in ``removed`` as ``start, end`` offsets of
    the original text.

    Every row and every other column stays. NULL and empty texts are returned as they are with nothing removed. Rows
    without an id rank last, in an order that their columns decide. Exact repeats of a row, in all columns, are one document
    and keep the same text.
    """
    keys, key, place = ["__rank", "__version"], ["rank", "version"], F.struct("rank", "version", "at")
    docs = docs.drop("removed")
    known = [F.col(c) for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    unnamed = F.xxhash64(*known).bitwiseAND(NO_ID - 1) + F.lit(NO_ID)
    keyed = docs.withColumns({"__rank": F.coalesce(F.col(id_col), unnamed), "__version": F.xxhash64(text_col)})

    # Later copies of a whole text need no units.
    same = ["version", "check"]
    whole = keyed.select(F.col("__rank").alias("rank"), F.col("__version").alias("version"), F.hash(text_col).alias("check"))
    copies = (whole.join(whole.groupBy(same).agg(F.min("rank").alias("first")), same).where("rank > first")
              .select(key).distinct())

    texts = keyed.select(*keys, F.col(text_col).alias("text"))
    shared = materialize(texts.select("text").mapInArrow(unit_rows(min_words, False), "unit long")
                         .groupBy("unit").agg(F.count("*").alias("uses")).where("uses > 1"))
    units = texts.mapInArrow(unit_rows(min_words, True), "rank long, version long, at int, unit long, around long")
    around = materialize(join_crowded(units, shared, ["unit"], "uses").drop("uses").join(copies, key, "left_anti"))
    alike = around.groupBy("unit", "around").agg(F.min(place).alias("first"), F.count("*").alias("uses"))
    settled = (around.join(alike.where("uses > 1").select("unit", "around", "first"), ["unit", "around"])
               .where(place > F.col("first")).groupBy(key).agg(F.collect_set("at").alias("units")))
    # The first text with each kind of surroundings stands for all texts that have them.
    mixed = alike.groupBy("unit").agg(F.count("*").alias("kinds")).where("kinds > 1").select("unit")
    edges = (alike.join(mixed, "unit").groupBy(F.col("first.rank").alias("__rank"), F.col("first.version").alias("__version"))
             .agg(F.collect_set("first.at").alias("__mixed")))

    # All columns go along, so that both joins with the texts can use the same shuffled rows.
    windows = keyed.join(edges, keys).mapInArrow(
        digest_rows(lambda text, units: text_windows(text, units, min_words), [text_col, "__mixed"], ["at", "high", "low"]),
        "rank long, version long, at int, high long, low long")
    earliest = (windows.groupBy("high", "low").agg(F.min(place).alias("first"), F.count("*").alias("uses"))
                .where("uses > 1").select("high", "low", "first"))
    # A window that overlaps its own first occurrence, as in "la la la", is part of it.
    apart = ((F.col("rank") != F.col("first.rank")) | (F.col("version") != F.col("first.version"))
             | (F.col("at") >= F.col("first.at") + min_words))
    none = F.array().cast("array<int>")
    later = (windows.join(earliest, ["high", "low"]).where(apart).groupBy(key).agg(F.collect_set("at").alias("windows"))
             .withColumn("units", none)
             .unionByName(settled.withColumn("windows", none))
             .unionByName(copies.select(*key, F.array(F.lit(WHOLE)).alias("windows"), none.alias("units")))
             .groupBy(key).agg(F.flatten(F.collect_list("windows")).alias("__windows"), F.flatten(F.collect_list("units")).alias("__units"))
             .withColumnsRenamed(dict(zip(key, keys))))

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def cut(texts: pd.Series, windows: pd.Series, units: pd.Series) -> pd.DataFrame:
        out = []
        for text, *repeated in zip(texts, windows, units):
            gone = [] if text is None else repeated_spans(text, *repeated, min_words)
            for start, end in reversed(gone):
                text = text[:start] + text[end:]
            out.append((text if gone else None, [{"start": a, "end": b} for a, b in gone]))
        return pd.DataFrame(out, columns=["text", "removed"])

    joined = keyed.join(later, keys, "left")
    # Only texts with repeated passages travel to Python.
    text = F.when(F.col("__windows").isNotNull(), F.col(text_col))
    return (joined.withColumn("__cut", cut(text, F.col("__windows"), F.col("__units")))
            .withColumn(text_col, F.coalesce("__cut.text", text_col)).withColumn("removed", F.col("__cut.removed"))
            .drop(*keys, "__windows", "__units", "__cut"))


def deduplicated_passages(spark, tables_dir: str) -> DataFrame:
    """Every document with the passages removed that an earlier document holds."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"))


def drop_repeated_passages(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated passages; those of which nothing is left go."""
    cut = remove_repeated_passages(docs)
    left = cut.where((F.size("removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text").cast("long"))
                           .otherwise(F.col("n_chars"))).select(*docs.columns)
