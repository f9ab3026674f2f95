"""Token ids of documents, packed into rows of fixed length for training.

Documents are tokenised and packed best-fit decreasing: the longest first, each to the row whose room fits it most
tightly. A segment tree over the possible amounts of room finds that row. Documents longer than a row are cut without
loss. Each partition packs what it reads, so no text is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickwise.sources.tables import read_table

#: Splits a text into the parts that are tokenised on their own: contractions, letters, digits, marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROW_TOKENS = 2048
BUFFER_TOKENS = 1 << 22  # tokens of the documents that are packed together
MATRIX_ROWS = 64
CACHE = 400_000
MATRIX = pa.schema({"matrix_id": pa.int64(), "rows": pa.int32(), "token_ids": pa.binary(),
                    "cumulative_lengths": pa.list_(pa.list_(pa.int32())), "position_resets": pa.list_(pa.list_(pa.int32())),
                    "doc_ids": pa.list_(pa.list_(pa.int64())), "doc_offsets": pa.list_(pa.list_(pa.int32()))})


class TokenCache(dict):
    """Remembers the token bytes of each stretch of text that follows a space."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= CACHE:
            self.clear()
        found = self[stretch] = self.encode(" " + stretch)
        return found

    def tokens(self, text: str | None) -> np.ndarray:
        """Ids of a text. A space before another character begins a new part, so stretches are tokenised once each."""
        first, *rest = (text or "").split(" ")
        if any(not s or s[0].isspace() for s in rest):
            return np.frombuffer(self.encode(text), "<u4")
        return np.frombuffer(self.encode(first) + b"".join(map(self.__getitem__, rest)), "<u4")


class RoomTree:
    """Rows by the room they have left, with the number of rows under every node of a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count, self.rows = [0] * (2 * self.leaves), [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int):
        node = self.leaves + room
        while node:
            self.count[node] += change
            node //= 2

    def put(self, room: int, row: int):
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest ``(room, row)`` with room for ``size``."""
        node = self.leaves + size
        while not self.count[node]:
            while node % 2 and node > 1:
                node //= 2
            if node <= 1:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indexes of the pieces in each row, best-fit decreasing."""
    tree, rows = RoomTree(capacity), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        room, row = tree.take(size) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > size:
            tree.put(room - size, row)
    return rows


def packed_rows(documents: list[tuple[int, np.ndarray]], capacity: int, pad: int, ids: str) -> Iterator[pd.DataFrame]:
    """Matrices of ``MATRIX_ROWS`` packed rows from ``(doc_id, tokens)``."""
    pieces = [(doc, at, tokens[at:at + capacity]) for doc, tokens in documents for at in range(0, len(tokens), capacity)]
    rows = pack_lengths(np.array([len(t) for *_, t in pieces], np.int64), capacity)
    for at in range(0, len(rows), MATRIX_ROWS):
        part = rows[at:at + MATRIX_ROWS]
        matrix = np.full((len(part), capacity), pad, ids)
        for line, row in zip(matrix, part):
            joined = np.concatenate([pieces[i][2] for i in row])
            line[:len(joined)] = joined
        ends = [np.cumsum([0, *(len(pieces[i][2]) for i in row)]).tolist() for row in part]
        yield pd.DataFrame({"rows": [len(part)], "token_ids": [matrix.tobytes()], "cumulative_lengths": [ends],
                            "position_resets": [[e[:-1] for e in ends]],
                            "doc_ids": [[[pieces[i][0] for i in row] for row in part]],
                            "doc_offsets": [[[pieces[i][1] for i in row] for row in part]]})


def pack_tokens(docs: DataFrame, ranks: bytes, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Token id matrices of ``docs(doc_id, text)``.

    ``ranks`` is the content of a rank file: a base64 token and its id per line. The id after the last one pads rows.
    One output row is a matrix: ``token_ids`` holds ``rows`` times ``row_tokens`` little-endian ids of two bytes, or
    four if the vocabulary needs them. ``cumulative_lengths`` are the bounds of each row's segments from 0 on,
    ``position_resets`` where positions start anew, ``doc_ids`` and ``doc_offsets`` the document and the token in it
    at which each segment begins. NULL and empty texts have no tokens and are in no row; NULL ids stay NULL.
    """
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    pad = max(merges.values()) + 1
    ids = "<u2" if pad < 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(merges)

    def pack(batches):
        cache = TokenCache(tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={}))
        held, size, number = [], 0, TaskContext.get().partitionId() << 32

        def flush():
            nonlocal number
            for matrix in packed_rows(held, row_tokens, pad, ids):
                yield pa.RecordBatch.from_pandas(matrix.assign(matrix_id=number), MATRIX, preserve_index=False)
                number += 1

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                tokens = cache.tokens(text.as_py()).astype(ids)
                held.append((doc.as_py(), tokens))
                size += len(tokens)
                if size >= BUFFER_TOKENS:
                    yield from flush()
                    held, size = [], 0
        yield from flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, from_arrow_schema(MATRIX))


def document_token_matrices(spark, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Packed token ids of all documents. The rank file defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder that
    the environment variable TOKENIZER_DIR names."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return pack_tokens(read_table(spark, tables_dir, "documents"), file.read())
