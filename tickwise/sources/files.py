"""CSV, JSON-record and snapshot files.

Stored tables are never overwritten in place: :func:`write_snapshot` writes a
new version folder and readers take the newest committed one, so a job can
read a table and publish its replacement in the same run.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV file or folder with a header, column types inferred (opt-in convenience).

    Columns are matched by header name, and one that a file lacks is NULL. Where files with different headers disagree on
    a type, the wider number type holds, and text if one of them is no number.
    """
    layouts = list(files_by_header(spark, path).values())
    if len(layouts) < 2:
        return spark.read.csv(path, header=True, inferSchema=True)
    kinds: dict[str, T.DataType] = {}
    for files in layouts:
        for field in spark.read.csv(files, header=True, inferSchema=True).schema.fields:
            kinds[field.name] = _wider(kinds.get(field.name, field.dataType), field.dataType)
    texts = [spark.read.csv(files, header=True) for files in layouts]
    return reduce(_union_by_name, texts).select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in kinds.items()])


NUMBERS = (T.IntegerType(), T.LongType(), T.DoubleType())


def _wider(one: T.DataType, other: T.DataType) -> T.DataType:
    if one == other:
        return one
    return max(one, other, key=NUMBERS.index) if one in NUMBERS and other in NUMBERS else T.StringType()


def _union_by_name(one: DataFrame, other: DataFrame) -> DataFrame:
    return one.unionByName(other, allowMissingColumns=True)


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under ``path`` by their first line, since one CSV scan gives all its files the columns of one of them."""
    lines = (spark.read.text(path).where("_metadata.file_block_start = 0")
             .select(decoded_path(F.col("_metadata.file_path")).alias("file"), "value", F.monotonically_increasing_id().alias("at")))
    alike: dict[str, list[str]] = {}
    for r in lines.groupBy("file").agg(F.min_by("value", "at").alias("head")).orderBy("file").collect():
        alike.setdefault(r["head"], []).append(r["file"])
    return alike


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   missing_ok: bool = False) -> DataFrame:
    """CSV scan with a declared schema; columns are matched by header name, so
    files whose writers ordered the columns differently read alike."""
    schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    if missing_ok and not exists(spark, path):
        return spark.createDataFrame([], schema)
    parts = []
    for files in files_by_header(spark, path).values():
        raw = spark.read.option("header", "true").option("inferSchema", "false").csv(files)
        parts.append(raw.select(*[_lenient(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def decoded_path(path: Column) -> Column:
    """A file path as written, from the percent-encoded form that scans report."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _lenient(c, dtype):
    """Text to ``dtype`` with the bar rules: whole numbers may read ``12000.0``,
    ``nan`` is NULL, dates with a UTC offset are moved to UTC first."""
    from tickwise.functions.parsing import to_double, to_utc_date, to_whole_long
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return to_whole_long(c).cast(dtype)
    if isinstance(dtype, T.DoubleType):
        return to_double(c)
    if isinstance(dtype, T.DateType):
        return to_utc_date(c)
    return c.try_cast(dtype)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header; ``mode`` is ``overwrite`` or ``append``."""
    df.write.mode(mode).option("header", "true").csv(path)


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Register ``df`` as a catalog table and return the table as read back."""
    df.write.mode(mode).saveAsTable(name)
    return df.sparkSession.table(name)


def read_history_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON records: files of JSON Lines or of one JSON array, indented or not, also mixed in one folder.

    Values are read as text and cast leniently to ``schema``, so numbers
    written as strings read as numbers. A missing path is an empty history.
    """
    schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    kinds = (spark.read.text(path).groupBy(decoded_path(F.col("_metadata.file_path")).alias("file"))
             .agg(F.max(F.ltrim("value").startswith("[")).alias("array")).collect())
    scans = [(multi, [r["file"] for r in kinds if r["array"] == (multi == "true")]) for multi in ("true", "false")]
    parts = [spark.read.schema(text).option("multiLine", multi).json(files) for multi, files in scans if files]
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.union, parts).select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_history_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines with ISO dates and explicit nulls."""
    (df.write.mode(mode).option("ignoreNullFields", "false")
     .option("dateFormat", "yyyy-MM-dd").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss")
     .json(path))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) or len(fs.globStatus(jpath) or []) > 0


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def _committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, os.path.join(path, "_SUCCESS"))


def write_snapshot(df: DataFrame, root: str, fmt: str = "parquet", by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version under ``root``, in folders by the columns ``by``, and return its path.

    Versions are named by UTC time plus a random suffix, so they sort by
    creation; the writer's ``_SUCCESS`` marker commits a version, and readers
    skip uncommitted ones. Nothing already under ``root`` is touched.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    target = os.path.join(root, f"v={stamp}-{uuid.uuid4().hex[:8]}")
    (df.write.format(fmt).mode("errorifexists").partitionBy(*by).option("ignoreNullFields", "false")
     .option("dateFormat", "yyyy-MM-dd").save(target))
    return target


def save_history(df: DataFrame, root: str) -> str:
    """Write a history as a new version of JSON records with ISO dates and explicit nulls."""
    return write_snapshot(df, root, "json")


def read_saved_history(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """The newest version that :func:`save_history` wrote; none yet is an empty history."""
    return read_history_json(spark, current_snapshot_path(spark, root) or os.path.join(root, "none"), schema)


def kept_history(df: DataFrame, root: str | None) -> DataFrame:
    """``df``, saved as a history first if a folder is given. The saved rows are read back, so nothing is computed twice."""
    return read_history_json(df.sparkSession, save_history(df, root), df.schema) if root else df


def kept_snapshot(df: DataFrame, root: str | None, by: Sequence[str] = ()) -> DataFrame:
    """``df``, written as a new Parquet version first and read back if a folder is given."""
    return df.sparkSession.read.schema(df.schema).parquet(write_snapshot(df, root, by=by)).select(*df.columns) if root else df


def publish_run(df: DataFrame, root: str, run_date, by: Sequence[str] = ("tier_dir",)) -> str:
    """File a run's rows under its date, in folders by ``by``.

    A rerun becomes the date's new version as a whole, so folders that it no longer has are gone from
    :func:`read_published_run`. Other dates are not touched.
    """
    return write_snapshot(df.drop("run_date"), os.path.join(root, f"run_date={run_date}"), by=by)


def read_published_run(spark: SparkSession, root: str, run_date) -> DataFrame | None:
    return read_current_snapshot(spark, os.path.join(root, f"run_date={run_date}"))


def current_snapshot_path(spark: SparkSession, root: str) -> str | None:
    versions = [d for d in _list_dirs(spark, root) if d.startswith("v=")]
    for name in reversed(versions):
        candidate = os.path.join(root, name)
        if _committed(spark, candidate):
            return candidate
    return None


def read_current_snapshot(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version under ``root``, or None when there is none."""
    path = current_snapshot_path(spark, root)
    return spark.read.format(fmt).load(path) if path else None


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the committed versions under ``root``, oldest first, found with one listing."""
    return sorted(path.split("/")[-2] for path in _matching(spark, os.path.join(root, "v=*", "_SUCCESS")))


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jpath) or []
    return [status.getPath().toString() for status in found]


def partition_folders(spark: SparkSession, root: str, by: Sequence[str]) -> tuple[list[str], list[str]]:
    """Partition folders of all committed versions under ``root``: the newest of every partition, and those it replaced."""
    versions = set(committed_versions(spark, root))
    found = sorted(path.split("/")[-len(by) - 1:] for path in _matching(spark, os.path.join(root, "v=*", *[f"{c}=*" for c in by])))
    newest: dict[tuple[str, ...], str] = {}
    replaced = []
    for version, *partition in found:
        if version in versions:
            if (before := newest.get(tuple(partition))) is not None:
                replaced.append(os.path.join(root, before, *partition))
            newest[tuple(partition)] = version
    return [os.path.join(root, version, *partition) for partition, version in newest.items()], replaced


def read_partition_versions(spark: SparkSession, root: str, by: Sequence[str], schema: str) -> DataFrame | None:
    """A table whose versions each hold only the partitions they changed: of every partition folder the newest committed one.

    ``schema`` includes the partition columns ``by``. None when nothing is committed yet. A version without rows commits
    an empty table.
    """
    paths, _ = partition_folders(spark, root, by)
    if not paths:
        return spark.createDataFrame([], schema) if committed_versions(spark, root) else None
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).drop("v")


def read_latest_named_file(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Rows of the CSV file in ``folder`` whose name sorts last (all text), under the names in its own header."""
    names = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
             .select(F.col("_metadata.file_name").alias("name"), decoded_path(F.col("_metadata.file_path")).alias("path")))
    newest = names.agg(F.max_by("path", "name")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no file like {pattern} in {folder}")
    return spark.read.csv(newest, header=True)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write folders partitioned by ``by``, replacing only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))
