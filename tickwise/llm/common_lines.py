"""Removal of lines that many documents share, such as menus, notices and licence headers.

Every line is normalised and hashed with its document and its place. Documents are counted per hash, and lines above
the threshold go from every document but the last one that holds them. What stays is put together again by place.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickwise.llm.crowded_keys import join_crowded
from tickwise.session import materialize
from tickwise.sources.tables import read_table

MIN_CHARS = 40           # shorter lines are never dropped
MIN_DOCS = 5             # documents that must hold a line before it goes
SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@F.arrow_udf(StringType())
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines at the given places."""
    out = []
    for text, places in zip(texts, dropped):
        gone = set(places.as_py() or ())
        out.append("\n".join(line for i, line in enumerate(text.as_py().split("\n")) if i not in gone) if gone else None)
    return pa.array(out, pa.string())


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without common lines in ``text_col``, with ``n_lines`` before dropping and the places ``dropped``.

    Lines are alike if they agree after outer white space is stripped and A-Z is lower-cased. Of at least ``min_docs``
    documents that share a line of ``min_chars`` characters or more, the one with the largest id keeps it, as often as
    it holds it. Every row and every other column stays; columns of the two new names are replaced. NULL and empty
    texts have one empty line and stay as they are. Rows with one id are one document, however often it is repeated. Rows
    without an id are a document per different text, and rank below all ids.
    """
    names = ["__id", "__text"]
    keyed = docs.drop("n_lines", "dropped").withColumns({"__id": F.col(id_col), "__text": F.xxhash64(text_col)})
    line = F.btrim("line", F.lit(SPACE))
    key = F.translate(line, UPPER, LOWER)
    doc = F.struct("__id", F.when(F.col("__id").isNull(), F.col("__text")).alias("text"))
    lines = (keyed.select(*names, F.posexplode(F.split(text_col, "\n")).alias("place", "line"))
             .where(F.length(line) >= min_chars)
             .select(*names, "place", F.xxhash64(key).alias("high"), F.hash(key).alias("low")))
    common = materialize(lines.groupBy("high", "low")
                         .agg(F.count_distinct(doc).alias("docs"), F.max(doc).alias("keeper"), F.count("*").alias("uses"))
                         .where(F.col("docs") >= min_docs).select("high", "low", "keeper", "uses"))
    dropped = (join_crowded(lines, common, ["high", "low"], "uses").where(doc != F.col("keeper"))
               .groupBy(*names).agg(F.collect_set("place").alias("dropped"))
               .withColumnsRenamed({"__id": "__of", "__text": "__version"}))
    joined = keyed.join(dropped, keyed["__id"].eqNullSafe(dropped["__of"]) & (keyed["__text"] == dropped["__version"]), "left")
    # Only texts that lose lines travel to Python.
    text = F.when(F.col("dropped").isNotNull(), F.col(text_col))
    return (joined.withColumn("n_lines", F.coalesce(F.length(text_col) - F.length(F.translate(text_col, "\n", "")), F.lit(0)) + 1)
            .withColumn(text_col, F.coalesce(without_lines(text, F.col("dropped")), text_col))
            .withColumn("dropped", F.array_sort(F.coalesce("dropped", F.array().cast("array<int>"))))
            .drop(*names, "__of", "__version"))


def documents_without_common_lines(spark, tables_dir: str) -> DataFrame:
    """Every document's number of lines, how many of them other documents make superfluous, and a digest of the rest."""
    kept = drop_common_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", F.col("n_lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


#: The same result in DuckDB over a table ``documents`` with unique ids.
COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (
    SELECT keyed.*, keeper IS NOT NULL AND keeper <> doc_id AS gone FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
