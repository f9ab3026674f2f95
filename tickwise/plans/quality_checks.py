"""Jobs that look for gaps and contradictions in the stored bar histories, and for the risk behind the pick tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.bars import basket_of_source, reduce_repeats
from tickwise.plans.market import clean_bars, historical_picks
from tickwise.sources.tables import read_table

HOLDING_DAYS = (5, 10, 20, 30)


def history_price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days on which two history files give different closes for a ticker."""
    bars = (reduce_repeats(read_table(spark, tables_dir, "bar_history"), ["source_file", "ticker"])
            .where("close IS NOT NULL").select("ticker", "bar_date", "source_file", "close"))
    a = bars.withColumnsRenamed({"source_file": "file_a", "close": "close_a"})
    b = bars.withColumnsRenamed({"source_file": "file_b", "close": "close_b"})
    pair = ["ticker", "file_a", "file_b"]
    order = Window.partitionBy(*pair).orderBy("bar_date")
    shared = (a.join(b, ["ticker", "bar_date"]).where("file_a < file_b")
              .withColumn("agreed", F.count_if(F.col("close_a") == F.col("close_b")).over(order)))
    ratio = F.try_divide("close_b", "close_a")
    return (shared.where("close_a <> close_b").groupBy(*pair, "agreed")
            .agg(F.min("bar_date").alias("first_date"), F.max("bar_date").alias("last_date"), F.count("*").alias("days"),
                 F.min(ratio).alias("min_ratio"), F.max(ratio).alias("max_ratio")).drop("agreed"))


def missing_bar_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of sessions that a basket's history file lacks for a listed ticker, from its first bar on."""
    bars = read_table(spark, tables_dir, "bar_history").withColumn("basket", basket_of_source())
    order = Window.partitionBy("basket").orderBy("bar_date")
    sessions = bars.select("basket", "bar_date").distinct().withColumn("number", F.row_number().over(order))
    listed = read_table(spark, tables_dir, "basket_members").select("basket", "ticker").distinct()
    held = (bars.where("close IS NOT NULL").select("basket", "ticker", "bar_date").distinct()
            .join(listed, ["basket", "ticker"], "left_semi").join(sessions, ["basket", "bar_date"])
            .select("basket", "ticker", "number"))
    ends = sessions.groupBy("basket").agg(F.max("number").alias("last"))
    following = F.lead("number").over(Window.partitionBy("basket", "ticker").orderBy("number"))
    gaps = (held.withColumn("next", following).join(ends, "basket")
            .select("basket", "ticker", (F.col("number") + 1).alias("from"),
                    (F.coalesce("next", F.col("last") + 1) - 1).alias("to"), F.lit(False).alias("never_loaded")))
    never = (listed.join(held, ["basket", "ticker"], "left_anti").join(ends, "basket")
             .select("basket", "ticker", F.lit(1).alias("from"), F.col("last").alias("to"), F.lit(True).alias("never_loaded")))
    found = gaps.where("from <= to").unionByName(never)
    first = sessions.select("basket", F.col("number").alias("from"), F.col("bar_date").alias("first_date"))
    last = sessions.select("basket", F.col("number").alias("to"), F.col("bar_date").alias("last_date"))
    return (found.join(first, ["basket", "from"]).join(last, ["basket", "to"])
            .select("basket", "ticker", "first_date", "last_date",
                    (F.col("to") - F.col("from") + 1).cast("bigint").alias("sessions"), "never_loaded"))


def tier_risk_by_holding_period(spark: SparkSession, tables_dir: str, holding_days: Sequence[int] = HOLDING_DAYS) -> DataFrame:
    """Returns and risk of each pick tier when a pick is sold at the last close of its holding period."""
    picks = historical_picks(spark, tables_dir).select("ticker", "bar_date", "tier", F.col("close").alias("paid"))
    day = F.unix_date("bar_date")
    order = Window.partitionBy("ticker").orderBy("day")
    bars = clean_bars(spark, tables_dir).select("ticker", "bar_date", "close", "low").withColumn("day", day)
    ahead = {n: order.rangeBetween(1, n) for n in holding_days}
    exits = F.array(*[F.struct(F.lit(n).alias("holding_days"), F.last("close", ignorenulls=True).over(w).alias("exit"),
                               F.min("low").over(w).alias("low")) for n, w in ahead.items()])
    ends = bars.withColumn("exits", exits).select("ticker", "bar_date", F.inline("exits"))
    held = picks.where("paid <> 0").join(ends.where("exit IS NOT NULL"), ["ticker", "bar_date"])
    gain, low = ((F.col(c) - F.col("paid")) / F.col("paid") * 100 for c in ("exit", "low"))
    return held.groupBy("tier", "holding_days").agg(
        F.count("*").alias("held_picks"), (F.count_if(gain > 0) / F.count("*") * 100).alias("win_rate"),
        F.avg(gain).alias("avg_return"), F.stddev_samp(gain).alias("return_stddev"),
        F.min(gain).alias("worst_return"), F.avg(low).alias("avg_low_return"))
