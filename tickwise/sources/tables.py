"""Reading the stored tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BAR_COLUMNS = ("close", "high", "low", "open", "volume")


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir``; both ``name.parquet`` and ``name/`` work.

    A folder in a store that only Spark reads (``scheme://``) holds ``name.parquet``.
    """
    single = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(single):
        return single
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_like(spark: SparkSession, table, columns) -> DataFrame:
    """Scan only ``columns`` of a table (a catalog name, a path, or a DataFrame),
    in the file's column order, so column pruning reaches the scan."""
    if isinstance(table, DataFrame):
        df = table
    elif os.path.sep in str(table) or str(table).endswith(".parquet"):
        df = spark.read.parquet(str(table))
    else:
        df = spark.table(str(table))
    return df.select(*columns)
