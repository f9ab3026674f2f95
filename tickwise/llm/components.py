"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each pass hangs every node's larger neighbours, then its smaller ones, on its smallest neighbour, so long
    chains shrink quickly and no component is ever gathered in one place. Links with a NULL end are ignored.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    state = _state(links)
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        hung = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                .distinct())
        least = hung.groupBy("u").agg(F.min("v").alias("low"))
        rest = hung.join(least, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = materialize(rest.union(least).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(links: DataFrame):
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())
