"""Backtests of the tier rule and the compound signals, and their grading.

The indicator table must be built with ``with_peaks=True`` (forward peaks are
native range-frame windows over the untrimmed series). Warm-up trimming is a
plain filter, since the indicator table carries each series' start date;
grading is a partial-then-final hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.bars import DAY, with_day
from tickwise.operators.indicators import START_COLUMNS, forward_peak, peak_columns, series_window
from tickwise.operators.screening import NO_TIER, classify, fired_signal

# Backtest signal names, in band order.
BACKTEST_SIGNALS = ("signal_1", "signal_2", "signal_3")
TIER_SHORT = {"Diamond Pick": "diamond", "Golden Pick": "golden", "Silver Pick": "silver"}


def _complete() -> Column:
    cond = F.lit(True)
    for c in START_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def backtest_start(ind: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Per series, the first date on which every needed indicator is present."""
    if "start_date" in ind.columns:
        return ind.where(F.col("start_date") == F.col("bar_date")).select(*keys, "start_date")
    return (ind.where(_complete()).groupBy(*keys).agg(F.min("bar_date").alias("start_date")))


def with_start(ind: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Every row with the ``start_date`` of its series (NULL when it never starts).
    Indicator tables that carry it already are returned as they are."""
    if "start_date" in ind.columns:
        return ind
    w = Window.partitionBy(*keys)
    return ind.withColumn("start_date", F.min(F.when(_complete(), F.col("bar_date"))).over(w))


def trim_warmup(ind: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Rows from each series' start on; series without a start are dropped.
    Later rows with missing indicators stay."""
    return with_start(ind, keys).where(F.col("bar_date") >= F.col("start_date"))


def historical_picks(ind: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Every row after the series' start row whose three-flag tier is not ``None``,
    with its forward peak return."""
    after = with_start(ind, keys).where(F.col("bar_date") > F.col("start_date"))
    return classify(after).where(F.col("tier") != NO_TIER)


GRADE_COLUMNS = ("total_picks", "winning_picks", "losing_picks", "win_rate", "loss_rate",
                 "avg_win", "avg_loss", "avg_return")


def grade(picks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Counts, win and loss rates and mean returns by ``by``. A pick without a
    return counts in the total but is neither a win nor a loss."""
    return _grade_aggregates(picks.groupBy(*by))


def _grade_aggregates(grouped, extra: Sequence[Column] = ()) -> DataFrame:
    r = F.col("return_pct")
    total = F.count(F.lit(1))
    wins = F.count_if(r > 0)
    losses = F.count_if(r <= 0)
    return grouped.agg(
        *extra,
        total.alias("total_picks"), wins.alias("winning_picks"), losses.alias("losing_picks"),
        (wins / total * 100).alias("win_rate"), (losses / total * 100).alias("loss_rate"),
        F.coalesce(F.avg(F.when(r > 0, r)), F.lit(0.0)).alias("avg_win"),
        F.coalesce(F.avg(F.when(r <= 0, r)), F.lit(0.0)).alias("avg_loss"),
        F.avg(r).alias("avg_return"))


def pick_performance(picks: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Grades picks by series, tier and calendar year."""
    return grade(picks.withColumn("year", F.year("bar_date")), [*keys, "tier", "year"])


def with_backtest_surge(trimmed: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Trimmed rows with the surge flag of :func:`signal_triggers`."""
    w = Window.partitionBy(*keys).orderBy(DAY).rowsBetween(-19, 0)
    mean = F.when(F.count(F.lit(1)).over(w) == 20, F.avg("volume").over(w))
    return trimmed.withColumn("backtest_surge", F.coalesce(F.col("volume") > 1.5 * mean, F.lit(False)))


def signal_triggers(ind: DataFrame, keys: Sequence[str] = ("ticker",),
                    names: Sequence[str] = BACKTEST_SIGNALS) -> DataFrame:
    """Compound-signal triggers after warm-up, each with whether a bar in the
    next five calendar days traded above its close.

    The volume mean restarts at the series' start (it is taken over trimmed
    rows only), as the backtest sees only trimmed history. It needs 20 rows,
    of which some may lack a volume. Indicator tables that carry the flag as
    ``backtest_surge`` need no window for it.
    """
    keys = list(keys)
    trimmed = trim_warmup(ind, keys)
    if "backtest_surge" not in ind.columns:
        trimmed = with_backtest_surge(trimmed, keys)
    prev_ok = (F.col("rsi_prev").isNotNull() & F.col("macd_prev").isNotNull()
               & F.col("williams_r_prev").isNotNull() & F.col("cci_prev").isNotNull())
    cand = trimmed.where((F.col("bar_date") > F.col("start_date")) & prev_ok)
    fired = cand.withColumn("signal", fired_signal(names, surge_col="backtest_surge")).where(F.col("signal").isNotNull())
    return fired.select("signal", *keys, "bar_date", "close",
                        F.coalesce(F.col("fwd_high") > F.col("close"), F.lit(False)).alias("won"))


def signal_performance(triggers: DataFrame, starts: DataFrame, keys: Sequence[str] = ("ticker",),
                       names: Sequence[str] = BACKTEST_SIGNALS) -> DataFrame:
    """Triggers, wins and win percentage per signal and series.

    A signal that never fired for any series of a scope (the keys before the
    ticker, e.g. a basket) gets a zero row for every series of that scope with
    a start. The candidate zero rows come from exploding the three names per
    started series and dropping (scope, signal) pairs that fired, an equi-join
    against at most three rows per scope.
    """
    keys = list(keys)
    scope = keys[:-1]
    counts = triggers.groupBy("signal", *keys).agg(
        F.count(F.lit(1)).alias("total_triggers"), F.count_if("won").alias("winning_triggers"))
    counts = counts.withColumn("win_pct", F.col("winning_triggers") / F.col("total_triggers") * 100)
    fired = triggers.select(*scope, "signal").distinct()
    zero = (starts.select(*keys, F.explode(F.array(*[F.lit(n) for n in names])).alias("signal"))
            .join(fired, [*scope, "signal"], "left_anti")
            .select("signal", *keys, F.lit(0).cast("bigint").alias("total_triggers"),
                    F.lit(0).cast("bigint").alias("winning_triggers"), F.lit(0.0).alias("win_pct")))
    return counts.unionByName(zero)


def common_calendar(ind: DataFrame, clean: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """All distinct bar dates from the latest per-series start onwards."""
    common_start = backtest_start(ind, keys).agg(F.max("start_date")).scalar()
    dates = clean.select(F.col("bar_date").alias("cal_date")).distinct()
    return dates.where(F.col("cal_date") >= common_start)


def asof_grid(calendar: DataFrame, bars: DataFrame, keys: Sequence[str] = ("ticker",),
              carry: Sequence[str] = ()) -> DataFrame:
    """For each calendar date and series, the last bar on or before it and the bar
    before that (series need two bars by then). A stale bar repeats on dates
    when only other series traded.

    Each bar is valid from its date until the day before the next bar (the
    last bar until the calendar's end). The validity range is exploded to days
    and equi-joined to the calendar, so the work is the grid size itself; no
    range join or cartesian product is needed. ``carry`` names bar columns to
    bring along.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("bar_date")
    lo = calendar.agg(F.min("cal_date")).scalar()
    hi = calendar.agg(F.max("cal_date")).scalar()
    valid = (bars.select(*keys, "bar_date", *carry)
             .withColumn("prev_date", F.lag("bar_date").over(w))
             .withColumn("next_date", F.lead("bar_date").over(w))
             .where(F.col("prev_date").isNotNull())
             .withColumn("until", F.coalesce(F.date_sub("next_date", 1), hi))
             .where((F.col("until") >= lo) & (F.col("bar_date") <= hi)))
    days = valid.select(*keys, F.col("bar_date").alias("asof_date"), "prev_date", *carry,
                        F.explode(F.sequence(F.greatest(F.col("bar_date"), lo), F.col("until"))).alias("cal_date"))
    return days.join(calendar, "cal_date").select("cal_date", *keys, "asof_date", "prev_date", *carry)


def picks_common_start(ind: DataFrame, clean: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Variant backtest on the shared calendar: four-condition tiers judged on
    each date's latest bars, with peaks measured from the calendar date."""
    keys = list(keys)
    calendar = common_calendar(ind, clean, keys)
    flagged = classify(ind, with_cci=True).select(*keys, "bar_date", "close", "condition_count", "tier")
    grid = asof_grid(calendar, flagged, keys, carry=("close", "condition_count", "tier"))
    grid = grid.where(F.col("condition_count") >= 1)
    # Peaks from the calendar date: probe rows (no high) join the series' bars
    # in one range-frame window, so only real bars feed the maximum.
    probes = grid.select(*keys, F.col("cal_date").alias("bar_date"), F.lit(None).cast("double").alias("high"),
                         F.lit(True).alias("_probe"), "asof_date", "close", "condition_count", "tier")
    real = clean.select(*keys, "bar_date", "high", F.lit(False).alias("_probe"),
                        F.lit(None).cast("date").alias("asof_date"), F.lit(None).cast("double").alias("close"),
                        F.lit(None).cast("int").alias("condition_count"), F.lit(None).cast("string").alias("tier"))
    both = with_day(probes.unionByName(real))
    peaked = both.withColumn("_peak", forward_peak(series_window(keys))).where(F.col("_probe"))
    return peaked.select(F.col("bar_date").alias("cal_date"), *keys, "tier", "condition_count", "close",
                         *peak_columns(F.col("_peak"), include_fwd_high=False))


def pick_performance_sets(picks: DataFrame) -> DataFrame:
    """Grades by tier, by ticker, and by ticker and tier in one grouping-sets pass."""
    sets = picks.groupingSets([[F.col("tier")], [F.col("ticker")], [F.col("ticker"), F.col("tier")]],
                              F.col("ticker"), F.col("tier"))
    graded = _grade_aggregates(sets, extra=[F.grouping_id("ticker", "tier").alias("_gid")])
    label = F.when(F.col("_gid") == 2, "tier").when(F.col("_gid") == 1, "ticker").otherwise("ticker_tier")
    return graded.select(label.alias("grouping"), "ticker", "tier", *GRADE_COLUMNS)


def daily_tier_returns(picks: DataFrame) -> DataFrame:
    """Mean peak return of each date's picks per tier, one column per tier, 0 when none."""
    return picks.groupBy("bar_date").agg(*[
        F.coalesce(F.avg(F.when(F.col("tier") == name, F.col("return_pct"))), F.lit(0.0)).alias(short)
        for name, short in TIER_SHORT.items()])


def cumulative_tier_returns(daily: DataFrame) -> DataFrame:
    """Running growth factor per tier: product of (1 + return / 100) up to each date.

    The window is partitioned by tier, three groups whose size is the number
    of pick dates, which the calendar bounds."""
    long = daily.select("bar_date", F.explode(F.array(*[
        F.struct(F.lit(short).alias("tier"), F.col(short).alias("r")) for short in TIER_SHORT.values()]))
        .alias("_t")).select(F.col("_t.tier").alias("tier"), "bar_date", F.col("_t.r").alias("r"))
    w = Window.partitionBy("tier").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, 0)
    return long.select("tier", "bar_date", F.product(F.lit(1.0) + F.col("r") / 100).over(w).alias("growth"))
