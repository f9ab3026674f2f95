"""File-to-table reconciliation.

Both sides are normalised to text the same way (table values written as
text, file null tokens as NULL, outer white space removed), then a single
tagged union is grouped by every column: each distinct row gets its count on
each side in one shuffle, with map-side partial counts. Every difference
mode is a filter on those counts; NULL equals NULL because grouping does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.text import strip_outer_space
from tickwise.sources.deliveries import DEFAULT_NULL_TOKENS


def _as_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    text = c.cast("string")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        plain = text.try_cast("decimal(38,18)").cast("string")
        plain = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), r"\.$", ".0")
        return F.when(text.contains("E") & text.try_cast("decimal(38,18)").isNotNull(), plain).otherwise(text)
    return text


def normalize_table(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Table values as text (integers plainly, dates ``yyyy-mm-dd``, doubles in
    shortest round-trip form without an exponent), outer white space removed."""
    columns = list(columns or table.columns)
    fields = {f.name: f for f in table.schema.fields}
    return table.select(*[strip_outer_space(_as_text(fields[c])).alias(c) for c in columns])


def normalize_file(file: DataFrame, columns: Sequence[str] | None = None,
                   null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """File cells equal to a null token become NULL, then outer white space goes."""
    columns = list(columns or file.columns)
    return file.select(*[strip_outer_space(F.when(~F.col(c).isin(*null_tokens), F.col(c))).alias(c)
                         for c in columns])


def side_counts(table: DataFrame, file: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct normalised row with ``table_count`` and ``file_count``."""
    columns = list(columns)
    t = normalize_table(table, columns).withColumn("_side", F.lit(0))
    f = normalize_file(file, columns).withColumn("_side", F.lit(1))
    return t.unionByName(f).groupBy(*columns).agg(
        F.count_if(F.col("_side") == 0).alias("table_count"),
        F.count_if(F.col("_side") == 1).alias("file_count"))


def table_minus_file(table: DataFrame, file: DataFrame, columns: Sequence[str],
                     mode: str = "default") -> DataFrame:
    """Table rows missing from the file.

    ``default``   rows occurring exactly once in the table and never in the file
    ``subtract``  distinct table rows never in the file
    ``except_all`` each row max(t - f, 0) times
    """
    columns = list(columns)
    counts = side_counts(table, file, columns)
    t, f = F.col("table_count"), F.col("file_count")
    if mode == "default":
        return counts.where((t == 1) & (f == 0)).select(*columns)
    if mode == "subtract":
        return counts.where((t >= 1) & (f == 0)).select(*columns)
    if mode == "except_all":
        return _repeat(counts.where(t > f).withColumn("_n", t - f), columns)
    raise ValueError(f"unknown mode {mode!r}")


_CHUNK = 10_000  # copies generated per row of the second explode


def _repeat(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row ``_n`` times. Copies are generated in chunks of at most
    ``_CHUNK``, so a row repeated millions of times never becomes one huge
    array inside one task."""
    n = F.col("_n")
    parts = df.select(*columns, n, F.explode(F.sequence(F.lit(0), ((n - 1) / _CHUNK).cast("bigint")))
                      .alias("_part"))
    size = F.least(F.lit(_CHUNK).cast("bigint"), n - F.col("_part") * _CHUNK).cast("int")
    return parts.select(*columns, F.explode(F.array_repeat(F.lit(1), size)).alias("_copy")).select(*columns)


def reconcile(table: DataFrame, file: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows whose counts differ, with the counts and where they were found."""
    columns = list(columns)
    counts = side_counts(table, file, columns)
    t, f = F.col("table_count"), F.col("file_count")
    found = F.when(f == 0, "table_only").when(t == 0, "file_only").otherwise("both")
    return counts.where(t != f).select(*columns, "table_count", "file_count", found.alias("found_in"))


def difference_summary(differences: DataFrame) -> DataFrame:
    """Counts of differing distinct rows and of copies per ``found_in``."""
    return differences.groupBy("found_in").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("table_count").alias("table_rows"), F.sum("file_count").alias("file_rows"))


def drill_down(table: DataFrame, file: DataFrame, columns: Sequence[str], key: str,
               values: DataFrame) -> DataFrame:
    """Both sides' normalised rows whose ``key`` is among ``values`` (a one-column
    DataFrame of key texts, compared after trimming), stacked with an origin
    tag. The key list is a semi-join, so it may be as long as the data."""
    columns = list(columns)
    wanted = values.select(strip_outer_space(F.col(values.columns[0]).cast("string")).alias(key)).distinct()
    t = normalize_table(table, columns).join(wanted, key, "left_semi").select(F.lit("table").alias("origin"), *columns)
    f = normalize_file(file, columns).join(wanted, key, "left_semi").select(F.lit("file").alias("origin"), *columns)
    return t.unionByName(f)


def column_profile(table: DataFrame, file: DataFrame,
                   null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Non-null count and Spark SQL type of every column on both sides, one
    aggregate pass per side, unpivoted to rows."""
    def profile(df: DataFrame, origin: str, nulls: Sequence[str] | None) -> DataFrame:
        counts = []
        for c in df.columns:
            present = F.col(c).isNotNull() if nulls is None else (F.col(c).isNotNull() & ~F.col(c).isin(*nulls))
            counts.append(F.count_if(present).alias(c))
        agg = df.agg(*counts)
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null"),
                                            F.lit(types[c]).alias("data_type")) for c in df.columns]))
        return agg.select(rows.alias("_r")).select(F.lit(origin).alias("origin"), "_r.column_name",
                                                   "_r.non_null", "_r.data_type")
    return profile(table, "table", None).unionByName(profile(file, "file", list(null_tokens)))
