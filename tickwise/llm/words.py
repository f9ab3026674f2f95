"""Words as runs of characters other than space, tab and line breaks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def frugal(batches: Iterator) -> Iterator:
    """The batches as they come. Memory that Arrow keeps after a batch is given back before the next one, since Python
    workers live on from job to job beside the executor's own memory."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def word_slice(text: Column, start: Column, words: Column) -> Column:
    """The text from word ``start`` (from 0) over ``words`` words, with the white space that follows each word."""
    pieces = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    return F.array_join(F.slice(pieces, (start + 1).cast("int"), words.cast("int")), "")


def word_chunks(text: Column, words: int) -> Column:
    """The text in parts of ``words`` words, the last one shorter, each with the white space that follows its words."""
    @F.arrow_udf(ArrayType(StringType()))
    def chunks(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            starts = [m.start() for i, m in enumerate(re.finditer(WORD, text or "")) if i % words == 0]
            out.append(None if text is None else [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])])
        return pa.array(out, pa.list_(pa.string()))
    return chunks(text)
