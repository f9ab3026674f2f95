"""Market-data jobs: clean bars, indicators, screens, backtests, tier history,
landed-export ingestion and per-basket daily runs.

Every job reads the stored tables from ``tables_dir`` and returns a lazy
DataFrame. Parameters such as the run date default to values derived from
the data (the newest bar date), so a job is reproducible on the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import backtest as bt
from tickwise.operators import history as hist
from tickwise.operators import screening as scr
from tickwise.operators.bars import (DAY, latest_landed, merge_sources, profile_history,
                                     refresh_histories)
from tickwise.operators.indicators import (DEFAULT, INDICATOR_COLUMNS, IndicatorParams, forward_peak,
                                           indicators, native_indicators, peak_columns, series_window)
from tickwise.plans.histories import Histories
from tickwise.sources import landings as ld
from tickwise.sources.files import kept_history, kept_snapshot, publish_run, read_published_run
from tickwise.sources.landings import parse_export_lines
from tickwise.session import materialize
from tickwise.sources.tables import read_table

BAR_OUT = ("ticker", "bar_date", "close", "high", "low", "open", "volume")


# ---------------------------------------------------------------- inputs

def clean_bars(spark: SparkSession, tables_dir: str, keep_day: bool = False) -> DataFrame:
    return merge_sources(read_table(spark, tables_dir, "bar_history"), keep_day=keep_day)


# Window columns that the tier rule, the compound signals and their backtests read beside MACD and RSI.
TIER_INPUT = ("williams_r", "cci", "williams_r_prev", "cci_prev")
SIGNAL_INPUT = (*TIER_INPUT, "obv", "obv_prev", "surge")
PICK_INPUT = (*TIER_INPUT, "start_date", "fwd_high", "peak_price", "peak_date", "return_pct")
BACKTEST_INPUT = (*PICK_INPUT, "obv", "obv_prev", "backtest_surge")


def indicator_table(spark: SparkSession, tables_dir: str, columns=None, with_peaks: bool = False,
                    with_volume: bool = False, shared: bool = False) -> DataFrame:
    """The indicator table of the clean bars, or the ``columns`` of it that a job reads. ``shared=True`` materializes
    it once for jobs whose outputs branch off it (see :func:`tickwise.session.materialize`)."""
    ind = indicators(clean_bars(spark, tables_dir, keep_day=True), with_peaks=with_peaks, with_volume=with_volume,
                     columns=columns)
    return materialize(ind) if shared else ind


def as_date(value) -> Column:
    """A date parameter given as a value or as a column expression."""
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def newest_bar_date(spark: SparkSession, tables_dir: str):
    """Default run date: the newest stored bar date (a scalar subquery, not a collect)."""
    return read_table(spark, tables_dir, "bar_history").agg(F.max("bar_date")).scalar()


def landed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_export_lines(read_table(spark, tables_dir, "bar_landings"))


def refreshed_histories(spark: SparkSession, tables_dir: str, listed_only: bool = False) -> DataFrame:
    return refresh_histories(read_table(spark, tables_dir, "bar_history"), landed_bars(spark, tables_dir),
                             read_table(spark, tables_dir, "basket_members"), listed_only)


def basket_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket's refreshed history, restricted to the tickers the basket lists."""
    return refreshed_histories(spark, tables_dir, listed_only=True).drop("source_file")


# ---------------------------------------------------------------- bars

def merge_history_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean bar per ticker and date; the history file sorting first wins."""
    return clean_bars(spark, tables_dir).select(*BAR_OUT, "source_file")


def bar_history_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct tickers and date range per history file, plus a total row."""
    return profile_history(read_table(spark, tables_dir, "bar_history"), ["source_file"])


def basket_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket's distinct tickers with their sorted position."""
    from pyspark.sql import Window
    m = read_table(spark, tables_dir, "basket_members").select("basket", "ticker").distinct()
    w = Window.partitionBy("basket").orderBy("ticker")
    return m.withColumn("position", F.row_number().over(w))


def trailing_period_bars(spark: SparkSession, tables_dir: str, basket: str | None = None,
                         as_of=None, days: int = 400) -> DataFrame:
    """Clean bars of one basket's tickers over the ``days`` calendar days up to ``as_of``.
    Defaults: the first basket by name and the newest clean bar date."""
    members = read_table(spark, tables_dir, "basket_members")
    chosen = F.lit(basket) if basket else members.agg(F.min("basket")).scalar()
    listed = members.where(F.col("basket") == chosen).select("ticker").distinct()
    history = read_table(spark, tables_dir, "bar_history")
    # The newest date is one value; as a constant it reaches the scan's filter, ahead of the merge.
    end = as_of if as_of is not None else history.agg(F.max("bar_date")).first()[0]
    end = F.lit(end).cast("date")
    period = history.where((F.col("bar_date") > F.date_sub(end, days)) & (F.col("bar_date") <= end))
    return merge_sources(period.join(listed, "ticker", "left_semi")).select(*BAR_OUT)


# ---------------------------------------------------------------- indicators

def compute_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full daily indicator table for all tickers."""
    return indicator_table(spark, tables_dir, (*BAR_OUT, *INDICATOR_COLUMNS)).select(*BAR_OUT, *INDICATOR_COLUMNS)


def _native(spark: SparkSession, tables_dir: str, *cols: str, **opts) -> DataFrame:
    """Native window indicators only (no pandas stage); unselected columns are pruned."""
    return native_indicators(clean_bars(spark, tables_dir, keep_day=True), **opts).select("ticker", "bar_date", *cols)


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _native(spark, tables_dir, *[f"sma{n}" for n in DEFAULT.sma_periods], with_lags=False)


def williams_r_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _native(spark, tables_dir, "williams_r", with_lags=False)


def mfi_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _native(spark, tables_dir, "mfi", with_lags=False)


def cci_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _native(spark, tables_dir, "cci", with_lags=False)


def obv_series(spark: SparkSession, tables_dir: str, seed: str = "volume") -> DataFrame:
    return _native(spark, tables_dir, "obv", p=IndicatorParams(obv_seed=seed), with_lags=False)


def ad_line_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _native(spark, tables_dir, "ad_line", with_lags=False)


def volume_surge_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _native(spark, tables_dir, "vol_mean20", "surge", with_volume=True, with_lags=False)


def forward_peak_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best high in the next five calendar days, its date and the peak return."""
    bars = clean_bars(spark, tables_dir, keep_day=True)
    peak = forward_peak(series_window(["ticker"]))
    return (bars.withColumn("_peak", peak)
            .select("ticker", "bar_date", "close", *peak_columns(F.col("_peak"), include_fwd_high=False)))


def _smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = clean_bars(spark, tables_dir, keep_day=True).select("ticker", "bar_date", "close", DAY)
    return indicators(bars, columns=())


def macd_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _smoothed(spark, tables_dir).select(
        "ticker", "bar_date", "macd", "macd_signal", (F.col("macd") - F.col("macd_signal")).alias("macd_hist"))


def rsi_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _smoothed(spark, tables_dir).select("ticker", "bar_date", "rsi")


def indicator_zone_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scr.indicator_zones(indicator_table(spark, tables_dir, ("mfi", "williams_r", "cci")))


# ---------------------------------------------------------------- screens

def momentum_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    ind = scr.with_momentum_flags(indicator_table(spark, tables_dir, TIER_INPUT))
    return ind.select("ticker", "bar_date", "rsi_prev", "macd_prev", "williams_r_prev", "cci_prev",
                      "f_rsi", "f_wr", "f_macd", "f_cci")


def strict_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scr.strict_screen(indicator_table(spark, tables_dir, TIER_INPUT)).select(
        "ticker", "bar_date", "close", "rsi", "williams_r", "macd", "macd_signal", "cci")


def tier_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scr.classify(indicator_table(spark, tables_dir, TIER_INPUT)).select(
        "ticker", "bar_date", "condition_count", "tier", "conditions")


def tier_with_cci_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scr.classify(indicator_table(spark, tables_dir, TIER_INPUT), with_cci=True).select(
        "ticker", "bar_date", "condition_count", "tier")


def compound_signal_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scr.compound_signals(indicator_table(spark, tables_dir, SIGNAL_INPUT, with_volume=True)).select(
        "ticker", "bar_date", "signal", "close")


def last_two_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scr.latest_rows(indicator_table(spark, tables_dir, TIER_INPUT), n=2, rank_col="recency").select(
        "ticker", "bar_date", "recency", "close", "rsi", "macd", "macd_signal", "williams_r", "cci")


SHORTLIST_OUT = ("ticker", "bar_date", "close", "rsi", "macd", "macd_signal", "williams_r", "cci",
                 "rsi_prev", "macd_prev", "williams_r_prev", "cci_prev", "condition_count", "tier", "conditions")


def latest_shortlist(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Tickers whose own latest bar earns a Diamond, Golden or Silver tier.

    With ``save_to``, the histories there take in every ticker's latest tier and the shortlisted indicator rows.
    """
    if not save_to:
        return scr.shortlist(indicator_table(spark, tables_dir, TIER_INPUT)).select(*SHORTLIST_OUT)
    store = Histories(spark, tables_dir, save_to)
    latest = materialize(scr.classify(scr.latest_rows(indicator_table(spark, tables_dir))))
    chosen = latest.where(F.col("tier") != scr.NO_TIER)
    for name, rows in {"tier_history": latest, "indicator_history": chosen}.items():
        stored = store.read(name)
        store.save(name, hist.replace_by_key(stored, rows.select(*stored.columns), ["bar_date", "ticker"]))
    return chosen.select(*SHORTLIST_OUT)


def latest_signal_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    ind = indicator_table(spark, tables_dir, SIGNAL_INPUT, with_volume=True, shared=True)
    return scr.latest_signal_status(ind, scr.shortlist(ind))


def latest_indicator_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.latest_indicator_rows(indicator_table(spark, tables_dir)).select(
        "ticker", "bar_date", "close", "rsi", "macd", "williams_r", "sma20", "sma50", "sma200", "ad_line")


def publish_shortlist_series(spark: SparkSession, tables_dir: str, run_date=None, save_to: str | None = None) -> DataFrame:
    """The full indicator series of each shortlisted ticker, under the run date and its tier folder. ``save_to`` files
    them there, in place of what an earlier run of the same date left."""
    ind = indicator_table(spark, tables_dir, shared=True)
    run = as_date(run_date) if run_date is not None else newest_bar_date(spark, tables_dir)
    chosen = scr.shortlist(ind).select("ticker", F.replace(F.col("tier"), F.lit(" "), F.lit("_")).alias("tier_dir"))
    rows = ind.join(chosen, "ticker").select(
        run.alias("run_date"), "tier_dir", "ticker", "bar_date", "close", *[c for c in INDICATOR_COLUMNS])
    if not save_to:
        return rows
    day = spark.range(1).select(run).first()[0]
    publish_run(rows, save_to, day)
    return read_published_run(spark, save_to, day).withColumn("run_date", as_date(day)).select(*rows.columns)


# ---------------------------------------------------------------- backtests

def backtest_start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bt.backtest_start(indicator_table(spark, tables_dir, ["start_date"]))


def warmup_trimmed_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bt.trim_warmup(indicator_table(spark, tables_dir)).select(
        "ticker", "bar_date", "close", "rsi", "williams_r", "macd", "macd_signal", "cci", "obv", "sma200", "mfi")


PICK_OUT = ("ticker", "bar_date", "tier", "condition_count", "conditions", "close", "rsi", "macd", "macd_signal",
            "williams_r", "cci", "peak_price", "peak_date", "return_pct")


def _picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bt.historical_picks(indicator_table(spark, tables_dir, PICK_INPUT, with_peaks=True))


def historical_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _picks(spark, tables_dir).select(*PICK_OUT)


def pick_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bt.pick_performance(_picks(spark, tables_dir))


def _triggers(spark: SparkSession, tables_dir: str, ind: DataFrame | None = None) -> DataFrame:
    return bt.signal_triggers(ind if ind is not None else indicator_table(spark, tables_dir, BACKTEST_INPUT, with_peaks=True))


def signal_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _triggers(spark, tables_dir)


def signal_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    ind = indicator_table(spark, tables_dir, BACKTEST_INPUT, with_peaks=True, shared=True)
    return bt.signal_performance(bt.signal_triggers(ind), bt.backtest_start(ind))


RESULT_OUT = ("run_date", "metric_type", "ticker", "tier", "year", "signal", "total_picks", "winning_picks",
              "losing_picks", "win_rate", "loss_rate", "avg_win", "avg_loss", "avg_return", "total_triggers",
              "winning_triggers", "win_pct")


def results_for(ind: DataFrame, run_date) -> DataFrame:
    """Tier-pick and signal performance of the shortlisted tickers, stamped with
    the run date, in one table (columns a shape lacks are NULL)."""
    chosen = scr.shortlist(ind).select("ticker")
    picks = bt.pick_performance(bt.historical_picks(ind)).withColumn("metric_type", F.lit("Original Picks"))
    signals = bt.signal_performance(bt.signal_triggers(ind), bt.backtest_start(ind)) \
        .withColumn("metric_type", F.lit("New Signals"))
    both = picks.unionByName(signals, allowMissingColumns=True).join(chosen, "ticker", "left_semi")
    return both.withColumn("run_date", as_date(run_date)).select(*RESULT_OUT)


def backtest_results(spark: SparkSession, tables_dir: str, run_date=None, save_to: str | None = None) -> DataFrame:
    """Both backtests of the shortlisted tickers, stamped with the run date; ``save_to`` keeps them as a history there."""
    run = run_date if run_date is not None else newest_bar_date(spark, tables_dir)
    return kept_history(results_for(indicator_table(spark, tables_dir, BACKTEST_INPUT, with_peaks=True, shared=True), run), save_to)


def common_backtest_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = materialize(clean_bars(spark, tables_dir, keep_day=True))
    return bt.common_calendar(indicators(clean, columns=["start_date"]), clean)


def asof_bar_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = materialize(clean_bars(spark, tables_dir, keep_day=True))
    return bt.asof_grid(bt.common_calendar(indicators(clean, columns=["start_date"]), clean), clean)


def _picks_common(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = materialize(clean_bars(spark, tables_dir, keep_day=True))
    return bt.picks_common_start(materialize(indicators(clean, columns=[*TIER_INPUT, "start_date"])), clean)


def historical_picks_common_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _picks_common(spark, tables_dir)


def pick_performance_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bt.pick_performance_sets(_picks_common(spark, tables_dir))


def daily_tier_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bt.daily_tier_returns(_picks(spark, tables_dir))


def cumulative_tier_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bt.cumulative_tier_returns(bt.daily_tier_returns(_picks(spark, tables_dir)))


# ---------------------------------------------------------------- tier history and briefing

def replace_tier_history(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Upsert of each ticker's latest tier into a stored tier history. The
    stored history stands in as every tier row with the latest date reading
    ``None``; the batch is the latest rows. ``save_to`` keeps the
    result as a history there."""
    tiers = materialize(scr.classify(indicator_table(spark, tables_dir, TIER_INPUT)).select("ticker", "bar_date", "tier"))
    from pyspark.sql import Window
    last = F.max("bar_date").over(Window.partitionBy("ticker"))
    marked = tiers.withColumn("_is_last", F.col("bar_date") == last)
    stored = marked.select("ticker", "bar_date",
                           F.when(F.col("_is_last"), F.lit(scr.NO_TIER)).otherwise(F.col("tier")).alias("tier"))
    batch = marked.where("_is_last").select("ticker", "bar_date", "tier")
    return kept_history(hist.replace_by_key(stored, batch, ["bar_date", "ticker"]), save_to)


def backfill_tier_history(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Tiers of all dates from all history files; ``save_to`` keeps them as a history there."""
    return kept_history(hist.backfill_tiers(read_table(spark, tables_dir, "bar_history")), save_to)


def tier_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.tier_transitions(backfill_tier_history(spark, tables_dir))


def latest_date_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.latest_date_candidates(materialize(backfill_tier_history(spark, tables_dir)))


def _context(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    tiers = materialize(backfill_tier_history(spark, tables_dir))
    ind = indicator_table(spark, tables_dir, (*BACKTEST_INPUT, *hist.CONTEXT_INDICATORS), with_peaks=True, shared=True)
    run = run_date if run_date is not None else newest_bar_date(spark, tables_dir)
    return hist.candidate_context(hist.latest_date_candidates(tiers), hist.tier_transitions(tiers),
                                  hist.latest_indicator_rows(ind), results_for(ind, run), run)


CONTEXT_OUT = ("ticker", "tier", *hist.UPGRADE_COLUMNS, "close", "rsi", "macd", "williams_r", "sma20", "sma50",
               "sma200", "ad_line", "win_rate", "avg_win")


def candidate_context(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    return _context(spark, tables_dir, run_date).select(*CONTEXT_OUT)


def candidate_screen_flags(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    return hist.candidate_screen_flags(_context(spark, tables_dir, run_date))


def candidate_briefing(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    return hist.candidate_briefing(_context(spark, tables_dir, run_date))


# ---------------------------------------------------------------- landed exports and baskets

def ingest_bar_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_bars(spark, tables_dir)


def landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed data lines with an unreadable date or close, kept apart for inspection."""
    return ld.landing_rejects(read_table(spark, tables_dir, "bar_landings"))


def latest_landed_bars(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Full reload of a bar history from landed exports alone; ``save_to`` keeps it as a new version there."""
    return kept_snapshot(latest_landed(landed_bars(spark, tables_dir)).select(*BAR_OUT), save_to)


def refresh_bar_history(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Every basket history upserted with landed bars; ``save_to`` keeps them as a new version there, by history file."""
    return kept_snapshot(refreshed_histories(spark, tables_dir).select("source_file", *BAR_OUT), save_to, by=["source_file"])


BASKET_KEYS = ("basket", "ticker")


def _basket_indicators(spark: SparkSession, tables_dir: str, shared: bool = False, **opts) -> DataFrame:
    ind = indicators(basket_bars(spark, tables_dir), BASKET_KEYS, **opts)
    return materialize(ind) if shared else ind


def shortlist_by_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scr.shortlist(_basket_indicators(spark, tables_dir, columns=TIER_INPUT), BASKET_KEYS).select(
        "basket", "ticker", "bar_date", "close", "condition_count", "tier", "conditions")


def multi_basket_signal_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    ind = _basket_indicators(spark, tables_dir, with_volume=True, shared=True, columns=SIGNAL_INPUT)
    return scr.latest_signal_status(ind, scr.shortlist(ind, BASKET_KEYS), BASKET_KEYS)


def pick_performance_by_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    ind = _basket_indicators(spark, tables_dir, with_peaks=True, columns=PICK_INPUT)
    return bt.pick_performance(bt.historical_picks(ind, BASKET_KEYS), BASKET_KEYS)


def signal_performance_by_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    ind = _basket_indicators(spark, tables_dir, with_peaks=True, shared=True, columns=BACKTEST_INPUT)
    perf = bt.signal_performance(bt.signal_triggers(ind, BASKET_KEYS), bt.backtest_start(ind, BASKET_KEYS),
                                 BASKET_KEYS)
    return perf.select("basket", "signal", "ticker", "total_triggers", "winning_triggers", "win_pct")
