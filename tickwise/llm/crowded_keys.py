"""Joins on keys of which one may be shared by a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_crowded(rows: DataFrame, table: DataFrame, keys: list[str], uses: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has each key once and in ``uses`` how many rows hold it.

    A key with more rows than a shuffle partition should get is split over as many partitions as its rows fill, and its
    row of ``table`` is sent to each of them. At most as many keys as there are partitions can be so crowded; only
    these are broadcast. ``table`` is read several times, so it should be stored.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = table.agg(F.sum(uses)).first()[0] or 0
    parts = F.greatest(F.lit(1), F.ceil(F.col(uses) * partitions / max(total, 1))).cast("int")
    crowded = table.where(parts > 1).select(*keys, parts.alias("__parts"))
    dealt = (rows.join(F.broadcast(crowded), keys, "left")
             .withColumn("__part", F.pmod(F.xxhash64(*rows.columns), F.coalesce("__parts", F.lit(1))).cast("int"))
             .drop("__parts"))
    copied = table.withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(copied, [*keys, "__part"]).drop("__part")
