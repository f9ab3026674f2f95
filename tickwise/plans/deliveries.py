"""Delivered trade files, ready to be reconciled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.reconcile import normalize_file
from tickwise.plans.upkeep import TRADE_COLUMNS
from tickwise.sources.deliveries import read_with_format


def delivered_trades(spark: SparkSession, path: str, skip_lines: int = 0) -> DataFrame:
    """Rows of a delivered trade file, or a folder of them, by the names in the header of each file."""
    options = {"skip_lines": skip_lines}
    return normalize_file(read_with_format(spark, path, TRADE_COLUMNS, options), TRADE_COLUMNS, null_tokens=())
