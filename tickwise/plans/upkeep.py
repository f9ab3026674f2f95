"""Table-upkeep jobs: holdings report, type 2 dimension conversion and
file-to-table reconciliation of the trade ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import portfolio as pf
from tickwise.operators import reconcile as rc
from tickwise.operators import scd
from tickwise.plans.market import clean_bars
from tickwise.sources.tables import read_table

TRADE_COLUMNS = ("trade_id", "account_id", "ticker", "trade_date", "side", "quantity", "price", "order_ref", "note")
DIM_KEYS = ("customer_id",)
DIM_TS = "load_timestamp"


# ---------------------------------------------------------------- holdings

def latest_holdings_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.latest_snapshot(read_table(spark, tables_dir, "holdings_snapshots"))


def lookback_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.lookback_closes(clean_bars(spark, tables_dir))


def holdings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.holdings_report(latest_holdings_snapshot(spark, tables_dir), lookback_closes(spark, tables_dir))


# ---------------------------------------------------------------- type 2 dimension

def _loads(spark, tables_dir):
    return read_table(spark, tables_dir, "customer_loads")


def _current(spark, tables_dir):
    return read_table(spark, tables_dir, "customer_current")


def superseded_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd.superseded_versions(_loads(spark, tables_dir), DIM_KEYS, DIM_TS)


def scd_stamp_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd.stamp_current(_current(spark, tables_dir), _loads(spark, tables_dir), DIM_KEYS, DIM_TS)


def scd_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd.history_versions(_loads(spark, tables_dir), DIM_KEYS, DIM_TS)


def scd_single_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd.single_versions(_loads(spark, tables_dir), DIM_KEYS, DIM_TS)


def scd2_load_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows as the original warehouse procedure emits them (its status text is
    returned by :func:`tickwise.operators.scd.scd2_compat`)."""
    rows, _status = scd.scd2_compat(_loads(spark, tables_dir), _current(spark, tables_dir), DIM_KEYS, DIM_TS)
    return rows


def scd2_load_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd.scd2_standard(_loads(spark, tables_dir), _current(spark, tables_dir), DIM_KEYS, DIM_TS)


# ---------------------------------------------------------------- reconciliation

def _pair(spark, tables_dir):
    return read_table(spark, tables_dir, "trade_ledger"), read_table(spark, tables_dir, "trade_extract")


def table_minus_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, f = _pair(spark, tables_dir)
    return rc.table_minus_file(t, f, TRADE_COLUMNS)


def table_minus_file_subtract(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, f = _pair(spark, tables_dir)
    return rc.table_minus_file(t, f, TRADE_COLUMNS, mode="subtract")


def table_minus_file_except_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, f = _pair(spark, tables_dir)
    return rc.table_minus_file(t, f, TRADE_COLUMNS, mode="except_all")


def reconcile_file_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, f = _pair(spark, tables_dir)
    return rc.reconcile(t, f, TRADE_COLUMNS)


def reconcile_drill_down(spark: SparkSession, tables_dir: str, trade_ids: DataFrame | None = None) -> DataFrame:
    """Both sides' rows for the given trade ids; by default every trade id that
    takes part in a difference."""
    t, f = _pair(spark, tables_dir)
    if trade_ids is None:
        trade_ids = rc.reconcile(t, f, TRADE_COLUMNS).select("trade_id").where(F.col("trade_id").isNotNull())
    return rc.drill_down(t, f, TRADE_COLUMNS, "trade_id", trade_ids)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, f = _pair(spark, tables_dir)
    return rc.column_profile(t.select(*TRADE_COLUMNS), f.select(*TRADE_COLUMNS))


def reconcile_difference_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct rows differ, and how many copies each side holds, per ``found_in``."""
    t, f = _pair(spark, tables_dir)
    return rc.difference_summary(rc.reconcile(t, f, TRADE_COLUMNS))


def publish_scd2(raw: DataFrame, silver: DataFrame, target_root: str, mode: str = "standard",
                 keys=DIM_KEYS, ts: str = DIM_TS) -> tuple[str, str]:
    """Convert and write the dimension as a new snapshot in one commit (the
    writer's success marker); returns the snapshot path and the status text."""
    from tickwise.sources.files import write_snapshot
    if mode == "compat":
        rows, status = scd.scd2_compat(raw, silver, keys, ts)
    else:
        rows, status = scd.scd2_standard(raw, silver, keys, ts), scd.STATUS_DONE
    return write_snapshot(rows, target_root), status


def reconcile_delivery(spark: SparkSession, table: DataFrame, file_path: str, options=None,
                       columns=None) -> dict[str, DataFrame]:
    """Reconcile a delivered file against a table: the file is read as text with
    the declared format options, only the file's columns of the table are
    scanned, and the result holds the differing rows, their counts per side
    and the column profile of both sides."""
    from tickwise.sources.deliveries import read_with_format
    from tickwise.sources.tables import read_table_like
    columns = list(columns or table.columns)
    file = read_with_format(spark, file_path, columns, options)
    side = read_table_like(spark, table, columns)
    differences = rc.reconcile(side, file, columns)
    return {"differences": differences, "counts": rc.difference_summary(differences),
            "profile": rc.column_profile(side, file)}
