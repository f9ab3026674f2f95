"""Labelled documents for training and the split that keeps some of them out of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, parts: int):
    """CRC-32 of an id's text modulo ``parts``: the same split for every table size."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts, F.lit(-1))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, parts: int, held_out: int, rows: int) -> DataFrame:
    """``text, label, place`` of at most ``rows`` labelled documents, none of them held out. They are those that come first
    by ``place``, a hash of the id."""
    chosen = (labels.where(F.col(label).isin(0, 1) & (remainder("doc_id", parts) != held_out))
              .select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
              .withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(rows))
    # At most ``rows`` pairs of numbers, so the texts need no shuffle.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "place")
