"""Delivered text files with quoted cells, read in pieces by many tasks.

A quoted cell may hold line breaks, so a piece of a file can begin in the middle of a record. A light pass over the
lines finds out how each piece ends if it begins between two records, and how if it begins inside a quoted cell. From these
answers, two per piece, follows how every piece really begins. Then each piece is parsed without the records that lie
across its edges. Those, one per edge at most, are put together and parsed by themselves.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise, tee

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.session import materialize
from tickwise.sources.files import decoded_path

# Functions that run in Spark's Python workers are shipped with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cell texts that a delivered file uses for a missing value.
DEFAULT_NULL_TOKENS = ("NULL", "null", "")
OPTIONS = {"delimiter": ",", "header": True, "quote": '"', "escape": None, "encoding": "UTF-8", "skip_lines": 0,
           "skip_blank_lines": True, "multi_line": True}
ROWS = 10_000            # records parsed at once
BOM = "\ufeff"


def ends_inside(line: str, inside: bool, delimiter: str, quote: str) -> bool:
    """Whether a line break after ``line`` lies in a quoted cell, given whether the line begins in one.

    A quote opens a cell only at its start; elsewhere it is text. In a quoted cell, two quotes stand for one.
    """
    at = 0
    while True:
        if not inside:
            if line[at:at + 1] != quote:
                at = line.find(delimiter, at) + 1
                if not at:
                    return False
                continue
            at += 1
        at = line.find(quote, at)
        while at >= 0 and line[at + 1:at + 2] == quote:
            at = line.find(quote, at + 2)
        if at < 0:
            return True
        at, inside = line.find(delimiter, at + 1) + 1, False
        if not at:
            return False


class Layout:
    """How the files of a delivery are written; small enough to travel with every task."""

    def __init__(self, columns: Sequence[str], options: Mapping[str, object] | None, null_tokens: Sequence[str]):
        if unknown := set(options or {}) - set(OPTIONS):
            raise ValueError(f"unknown format options: {sorted(unknown)}")
        opts = OPTIONS | dict(options or {})
        self.columns, self.tokens = list(columns), set(null_tokens)
        self.delimiter, self.quote = str(opts["delimiter"]), str(opts["quote"])
        self.escape = None if opts["escape"] in (None, opts["quote"]) else str(opts["escape"])
        self.encoding, self.skip, self.header = str(opts["encoding"]), int(opts["skip_lines"]), bool(opts["header"])
        self.skip_blank = opts["skip_blank_lines"]

    def reader(self, stream):
        csv.field_size_limit(sys.maxsize)
        return csv.reader(stream, delimiter=self.delimiter, quotechar=self.quote, escapechar=self.escape,
                          doublequote=self.escape is None)

    def names(self, header: list[str]) -> list[str]:
        if other := [n for n in header if n not in self.columns]:
            raise ValueError(f"the header names columns that are not expected: {other}")
        return header

    def cells(self, names: list[str], row: list[str]) -> list[str | None]:
        cells = dict(zip(names, row))
        return [None if cells.get(c) in self.tokens else cells.get(c) for c in self.columns]

    def frames(self, records: Iterator[list[str | None]]) -> Iterator[pd.DataFrame]:
        part = []
        for record in records:
            part.append(record)
            if len(part) == ROWS:
                yield pd.DataFrame(part, columns=self.columns, dtype=object)
                part = []
        if part:
            yield pd.DataFrame(part, columns=self.columns, dtype=object)

    def file_records(self, content: bytes) -> Iterator[list[str | None]]:
        """All records of a whole file."""
        stream = io.StringIO(content.decode(self.encoding).removeprefix(BOM), newline="")
        for _ in range(self.skip):
            stream.readline()
        rows = self.reader(stream)
        names = self.names(next(rows, self.columns)) if self.header else self.columns
        return (self.cells(names, row) for row in rows if row or not self.skip_blank)

    def piece_lines(self, start: int, lines: Iterator[str]) -> Iterator[str]:
        """The lines of a piece without those above a file's header."""
        for number, line in enumerate(lines):
            if start or number >= self.skip:
                yield line if start or number else line.removeprefix(BOM)

    def ends(self, lines: Iterator[str]) -> tuple[bool, bool]:
        """Whether a piece ends inside a quoted cell, if it begins between records and if it begins inside such a cell."""
        between, inside = False, True
        for line in lines:
            if self.quote in line:
                between, inside = (ends_inside(line, state, self.delimiter, self.quote) for state in (between, inside))
        return between, inside

    def edges(self, lines: Iterator[str], inside: bool) -> list[tuple[bool, str]]:
        """What a piece holds of records across its edges: ``(whether a record begins, text)``."""
        head, tail, begun = [], [], not inside
        for line in lines:
            (tail if begun else head).append(line)
            if self.quote in line:
                inside = ends_inside(line, inside, self.delimiter, self.quote)
            if not inside:
                begun, tail = True, []
        return [(False, "\n".join(head))] * bool(head) + [(True, "\n".join(tail))] * bool(tail)

    def after_first(self, lines: Iterator[str], inside: bool) -> Iterator[str]:
        """The lines after the end of a record that an earlier piece began."""
        for line in lines:
            if not inside:
                yield line
            elif self.quote in line:
                inside = ends_inside(line, inside, self.delimiter, self.quote)


def pieces_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, Iterator[str]]]:
    """``file, start, lines`` of each piece of a file that a task reads, in order."""
    rows = ((file, start, line) for batch in batches for file, start, line in zip(batch["file"], batch["start"], batch["value"]))
    for (file, start), part in groupby(rows, key=lambda r: r[:2]):
        yield file, start, (r[2] for r in part)


def read_with_format(spark: SparkSession, path: str, columns: Sequence[str],
                     options: Mapping[str, object] | None = None,
                     null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """All-text rows of a delivered file, or a folder of them, from warehouse-style format options.

    Honoured options: ``delimiter``, ``header``, ``quote``, ``escape`` (default: quotes are doubled), ``encoding``,
    ``skip_lines`` (lines above the header of every file) and ``skip_blank_lines``. Any other option is an error. Columns are
    found by the names in each file's header, without a header by position. A column that a file lacks is NULL; a name
    that is not among ``columns`` is an error. Cells equal to one of ``null_tokens`` become NULL; a record of empty
    cells is a row. Files are read in pieces by many tasks, also where quoted cells hold line breaks; only files with
    escape characters or in other encodings than UTF-8 are parsed by one task each.
    """
    layout = Layout(columns, options, null_tokens)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in layout.columns])
    if layout.escape or layout.encoding.upper().replace("-", "") != "UTF8":
        def parse_files(batches):
            for batch in batches:
                for content in batch["content"]:
                    yield from layout.frames(layout.file_records(content))
        return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse_files, schema)

    lines = spark.read.option("lineSep", "\n").text(path).select(
        decoded_path(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    later, names = _piece_states(lines, layout)
    opened = {piece for piece, (inside, _) in later.items() if inside}
    before_open = {previous for inside, previous in later.values() if inside}

    def parse_pieces(batches):
        for file, start, part in pieces_of(batches):
            part = layout.after_first(layout.piece_lines(start, part), (file, start) in opened)
            rows = layout.reader(f"{line}\n" for line in part)
            header = names[file] if start else layout.names(next(rows, layout.columns)) if layout.header else layout.columns
            if (file, start) in before_open:        # the last record goes on in the next piece
                rows = (row for row, _ in pairwise(rows))
            yield from layout.frames(layout.cells(header, row) for row in rows if row or not layout.skip_blank)

    whole = lines.mapInPandas(parse_pieces, schema)
    if not opened:
        return whole

    def find_edges(batches):
        for file, start, part in pieces_of(batches):
            if (file, start) in opened or (file, start) in before_open:
                found = layout.edges(layout.piece_lines(start, part), (file, start) in opened)
                yield pd.DataFrame([(file, start, i, *edge) for i, edge in enumerate(found)],
                                   columns=["file", "start", "place", "begins", "text"])

    def parse_edges(batches):
        for batch in batches:
            rows = ((names[file], next(layout.reader(io.StringIO(text + "\n", newline="")))) for file, text in zip(batch["file"], batch["text"]))
            yield from layout.frames(layout.cells(*row) for row in rows)

    in_order = Window.partitionBy("file").orderBy("start", "place")
    across = (lines.mapInPandas(find_edges, "file string, start long, place int, begins boolean, text string")
              .withColumn("record", F.count_if("begins").over(in_order)).groupBy("file", "record")
              .agg(F.array_sort(F.collect_list(F.struct("start", "place", "text"))).alias("parts"))
              .select("file", F.array_join("parts.text", "\n").alias("text")))
    return whole.union(across.mapInPandas(parse_edges, schema))


def _piece_states(lines: DataFrame, layout: Layout) -> tuple[dict, dict]:
    """For each later piece of a file that has several, whether it begins inside a quoted cell, and the piece before it;
    and the column names of these files. The driver gets one row for each piece of such files."""
    def find(batches):
        for file, start, part in pieces_of(batches):
            part = layout.piece_lines(start, part)
            first, part = tee(part) if not start and layout.header else (None, part)
            names = next(layout.reader(f"{line}\n" for line in first), layout.columns) if first else None
            del first
            yield pd.DataFrame([(file, start, names, *layout.ends(part))], columns=["file", "start", "names", "between", "inside"])

    found = materialize(lines.mapInPandas(find, "file string, start long, names array<string>, between boolean, inside boolean"))
    large = found.where("start > 0").select("file").distinct()
    later, names, state, last = {}, {}, False, (None, 0)
    for file, start, header, between, inside in found.join(large, "file").orderBy("file", "start").collect():
        if file == last[0]:
            later[file, start] = state, last
        else:
            state, names[file] = False, layout.names(header) if layout.header else layout.columns
        state, last = inside if state else between, (file, start)
    return later, names
