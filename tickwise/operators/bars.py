"""Bar tables: merging stored histories, landed bars and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICE_COLUMNS = ("close", "high", "low", "open")
VALUE_COLUMNS = PRICE_COLUMNS + ("volume",)
DAY = "_day"


def _largest_values_first() -> list[Column]:
    """Sort order picking the largest (close, high, low, open, volume), NULLs lowest."""
    return [F.col(c).desc_nulls_last() for c in VALUE_COLUMNS]


def with_day(df: DataFrame, date_col: str = "bar_date") -> DataFrame:
    """Integer day number of the bar date; windows order by it so row frames
    and calendar-day range frames share one sort."""
    return df.withColumn(DAY, F.unix_date(F.col(date_col)))


def merge_sources(history: DataFrame, keys: Sequence[str] = ("ticker",),
                  source_col: str = "source_file", keep_day: bool = False) -> DataFrame:
    """One clean bar per series and date from overlapping history files.

    The source that sorts first (byte order) wins a (key, date); several rows
    of that source reduce to the largest by (close, high, low, open, volume).
    The table is hash-partitioned by ``keys`` once, so the per-date choice and
    every later per-series window reuse the same exchange.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, DAY).orderBy(F.col(source_col).asc(), *_largest_values_first())
    out = (with_day(history).repartition(*keys)
           .withColumn("_rank", F.row_number().over(w))
           .filter(F.col("_rank") == 1)
           .select(*keys, "bar_date", *VALUE_COLUMNS, source_col, DAY))
    return out if keep_day else out.drop(DAY)


def reduce_repeats(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Within one history, several rows of a (key, date) reduce to the largest values.

    A grouped ``max`` of the value struct (struct order puts NULL fields
    lowest) combines map-side before the shuffle, so repeated rows cost
    nothing extra to move.
    """
    keys = list(keys)
    return (history.groupBy(*keys, "bar_date")
            .agg(F.max(F.struct(*VALUE_COLUMNS)).alias("_v"))
            .select(*keys, "bar_date", *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS]))


def _landing_order() -> Column:
    return F.struct("landed_at", "file_path", "line_no")


def latest_landed(landed: DataFrame) -> DataFrame:
    """Per (ticker, bar_date) the values of the last landed line (by landed_at,
    file_path, line_no), NULLs included. ``max_by`` aggregates partially, so a
    heavily polled symbol collapses map-side before the shuffle."""
    bars = landed.filter(F.col("bar_date").isNotNull())
    return (bars.groupBy("ticker", "bar_date")
            .agg(F.max_by(F.struct(*VALUE_COLUMNS), _landing_order()).alias("_v"))
            .select("ticker", "bar_date", *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS]))


def latest_non_null_landed(landed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (ticker, bar_date), and the columns ``by`` if given, and per value column, the value of the last landed line
    whose value in that column is not NULL (NULL when none is).

    Each column keeps its value together with its landing position, so the
    result is a pure maximum: it can be combined across batches and replays
    in any order and gives the same answer. Lines without a gap, which most
    are, compete as a whole; only the others do so column by column.
    """
    bars = landed.filter(F.col("bar_date").isNotNull())
    order, whole = _landing_order().alias("o"), reduce(Column.__and__, [F.col(c).isNotNull() for c in VALUE_COLUMNS])
    gaps = [F.max(F.when(~whole & F.col(c).isNotNull(), F.struct(order, F.col(c).alias("v")))).alias(c) for c in VALUE_COLUMNS]
    latest = bars.groupBy(*by, "ticker", "bar_date").agg(F.max(F.when(whole, F.struct(order, *VALUE_COLUMNS))).alias("_whole"), *gaps)
    of_whole = {c: F.when(F.col("_whole").isNotNull(), F.struct(F.col("_whole.o").alias("o"), F.col(f"_whole.{c}").alias("v")))
                for c in VALUE_COLUMNS}
    return latest.select(*by, "ticker", "bar_date", *[F.greatest(of_whole[c], c).alias(c) for c in VALUE_COLUMNS])


def unwrap_latest(df: DataFrame) -> DataFrame:
    """Turn the (position, value) structs of :func:`latest_non_null_landed` into values."""
    return df.select(*[c for c in df.columns if c not in VALUE_COLUMNS],
                     *[F.col(f"{c}.v").alias(c) for c in VALUE_COLUMNS])


def upsert_bars(stored: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys``; per column the fresh value wins unless it is NULL."""
    keys = list(keys)
    s = stored.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in VALUE_COLUMNS])
    f = fresh.select(*keys, *[F.col(c).alias(f"_f_{c}") for c in VALUE_COLUMNS])
    return (s.join(f, keys, "full")
            .select(*keys, *[F.coalesce(F.col(f"_f_{c}"), F.col(f"_s_{c}")).alias(c) for c in VALUE_COLUMNS]))


def basket_of_source(source_col: str = "source_file") -> Column:
    """Basket name of a history file ``history/<basket>.csv``."""
    return F.regexp_extract(F.col(source_col), r"^history/(.+)\.csv$", 1)


def refresh_histories(history: DataFrame, landed: DataFrame, members: DataFrame,
                      listed_only: bool = False) -> DataFrame:
    """Upsert freshly landed bars into every basket history file.

    Stored rows of a file reduce to one per (ticker, date); landed bars of the
    basket's listed tickers are merged in column by column, the latest
    non-NULL landed value winning. Tickers of the file that the basket no
    longer lists keep their stored rows, or are left out with ``listed_only``.
    The landed side is reduced to one row per (ticker, date) before it meets
    the basket lists, so its size is bounded by the bar count, not by how
    often a symbol was fetched.
    """
    return merge_landed(history, latest_non_null_landed(landed), members, listed_only)


def merge_landed(history: DataFrame, latest: DataFrame, members: DataFrame, listed_only: bool = False) -> DataFrame:
    """:func:`refresh_histories` with landed bars that :func:`latest_non_null_landed` has reduced already.

    Both sides meet in one grouping, partitioned by basket and ticker so that later series windows need no other exchange.
    It groups by these two first, so its sort serves the series as well and a task holds its rows in one sort at a time.
    """
    basket, values = basket_of_source(), F.struct(*VALUE_COLUMNS)
    files = history.select("source_file").distinct().withColumn("basket", basket)
    listed = members.select("basket", "ticker").distinct()
    stored = history.withColumn("basket", basket)
    if listed_only:
        stored = stored.join(listed, ["basket", "ticker"], "left_semi")
    fresh = unwrap_latest(latest).join(listed.join(files, "basket"), "ticker")
    keys = ["basket", "source_file", "ticker", "bar_date"]
    both = (stored.select(*keys, values.alias("_stored"))
            .unionByName(fresh.select(*keys, values.alias("_fresh")), allowMissingColumns=True)
            .repartition("basket", "ticker").groupBy("basket", "ticker", "source_file", "bar_date")
            .agg(F.max("_stored").alias("_stored"), F.max("_fresh").alias("_fresh")))
    return both.select(*keys, *[F.coalesce(f"_fresh.{c}", f"_stored.{c}").alias(c) for c in VALUE_COLUMNS])


def filter_universe(bars: DataFrame, tickers: DataFrame, ticker_col: str = "ticker") -> DataFrame:
    """Bars of the listed tickers only (a semi-join; adaptive execution broadcasts
    the list when its measured size is small)."""
    return bars.join(tickers.select(F.col(ticker_col).alias("ticker")).distinct(), "ticker", "left_semi")


def union_dedup(sources: Sequence[DataFrame], keys: Sequence[str] = ("ticker", "bar_date")) -> DataFrame:
    """Concatenate histories; per key the row of the earliest source in the list
    wins (repeats within that source reduce to the largest values)."""
    keys = list(keys)
    tagged = None
    for i, df in enumerate(sources):
        part = df.withColumn("_priority", F.lit(i))
        tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(F.col("_priority"), *_largest_values_first())
    return (tagged.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .drop("_rank", "_priority"))


def profile_history(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows (repeats included), distinct tickers and date range, per ``by`` group
    plus a total row (``by`` columns NULL), in one rollup pass."""
    grouped = bars.rollup(*by) if by else bars.groupBy()
    return grouped.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticker").alias("tickers"),
                       F.min("bar_date").alias("first_date"), F.max("bar_date").alias("last_date"))
