"""Operators on small made-up tables whose results are worked out by hand."""

import datetime as dt

import pytest

from helpers import bars_df, wave_bars
from tickwise.operators import backtest as bt
from tickwise.operators import screening as scr
from tickwise.operators.indicators import indicators
from tickwise.operators.portfolio import lookback_closes
from tickwise.operators.reconcile import column_profile
from tickwise.operators.scd import single_versions

#: A row that meets the RSI, MACD and CCI conditions, but not that of Williams %R.
ROW = dict(close=10.0, rsi=60.0, rsi_prev=50.0, williams_r=-50.0, williams_r_prev=-60.0, macd=1.0, macd_prev=0.5,
           macd_signal=0.5, cci=0.0, cci_prev=0.0, obv=10.0, obv_prev=5.0, mfi=50.0, sma200=9.0, surge=False,
           fwd_high=11.0, return_pct=10.0)
NO_FLAG = dict(rsi=40.0, macd=-1.0, cci=500.0)


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def table(spark, *rows):
    """``rows``: (ticker, day of the month, values that differ from ``ROW``)."""
    kinds = ", ".join(f"{c} {'boolean' if c == 'surge' else 'double'}" for c in ROW)
    return spark.createDataFrame([(t, day(d), *{**ROW, **changed}.values()) for t, d, changed in rows],
                                 f"ticker string, bar_date date, {kinds}")


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_strict_screen_needs_all_four_conditions(spark):
    ind = table(spark, ("A", 2, dict(williams_r=-22.0)), ("B", 2, {}), ("C", 2, dict(williams_r=-22.0, cci=200.0)))
    assert found(scr.strict_screen(ind), "ticker") == [("A",)]


def test_zone_bounds_are_strict(spark):
    ind = table(spark, ("A", 2, dict(rsi=70.0, mfi=80.0, williams_r=-20.0, cci=200.0, macd=0.0)),
                ("B", 2, dict(rsi=70.5, mfi=80.5, williams_r=-19.5, cci=200.5, macd=0.1)),
                ("C", 2, dict(rsi=29.5, mfi=19.5, williams_r=-80.5, cci=-200.5, macd=-0.1)), ("D", 2, dict(rsi=None, macd=None)))
    zones = {r[0]: tuple(r[1:]) for r in scr.indicator_zones(ind).drop("bar_date").collect()}
    assert zones == {"A": ("neutral",) * 4 + ("zero",), "B": ("overbought",) * 4 + ("positive",),
                     "C": ("oversold",) * 4 + ("negative",), "D": (None, "neutral", "neutral", "neutral", None)}


def test_shortlist_judges_each_ticker_by_its_own_last_bar(spark):
    ind = table(spark, ("A", 4, {}), ("B", 3, {}), ("B", 4, NO_FLAG), ("C", 2, dict(williams_r=-10.0)))
    chosen = scr.shortlist(ind)
    assert found(chosen, "ticker", "bar_date", "tier") == [("A", day(4), "Golden Pick"), ("C", day(2), "Diamond Pick")]
    kept = scr.restrict_to_shortlist(ind, chosen.union(chosen))
    assert found(kept, "ticker", "bar_date") == [("A", day(4)), ("C", day(2))]


def test_status_of_the_last_bar(spark):
    fires = dict(rsi=57.0, williams_r=-20.0)
    ind = table(spark, ("A", 4, fires), ("B", 3, fires), ("B", 4, {}), ("C", 4, dict(macd_prev=None, obv_prev=None)), ("D", 4, fires))
    status = scr.latest_signal_status(ind, spark.createDataFrame([("A",), ("B",), ("C",)], "ticker string"))
    assert found(status, "ticker", "signal_status") == [("A", "Signal 1"), ("B", "None of the new signals triggered"),
                                                        ("C", "Not enough data for signal check")]


def test_surge_needs_twenty_volumes(spark):
    def surges(rows):
        volumes = [(*r[:6], 10) for r in rows[:-1]] + [(*rows[-1][:6], 100)]
        return found(indicators(bars_df(spark, volumes), with_volume=True), "bar_date", "surge")[-1][1]
    assert surges(wave_bars("A", 20)) is True          # mean 14.5, and 100 is above 21.75
    assert surges(wave_bars("A", 19)) is False


def test_picks_begin_after_the_first_complete_row(spark):
    ind = table(spark, ("A", 2, dict(sma200=None)), ("A", 3, {}), ("A", 4, {}), ("A", 5, NO_FLAG), ("A", 8, dict(sma200=None)),
                ("B", 8, dict(mfi=None)))
    assert found(bt.historical_picks(ind), "ticker", "bar_date", "tier") == [("A", day(4), "Golden Pick"), ("A", day(8), "Golden Pick")]


def test_grid_repeats_the_last_bar_and_needs_two(spark):
    bars = table(spark, *[("A", d, {}) for d in (5, 8, 10)], ("B", 8, {}), ("B", 9, {}))
    calendar = spark.createDataFrame([(day(8),), (day(9),), (day(10),)], "cal_date date")
    assert found(bt.asof_grid(calendar, bars), "ticker", "cal_date", "asof_date", "prev_date") == [
        ("A", day(8), day(8), day(5)), ("A", day(9), day(8), day(5)), ("A", day(10), day(10), day(8)),
        ("B", day(9), day(9), day(8)), ("B", day(10), day(9), day(8))]


def test_common_start_measures_peaks_from_the_calendar_date(spark):
    ind = table(spark, *[("A", d, {}) for d in (2, 3, 4, 9)], ("B", 3, {**NO_FLAG, "mfi": None}), *[("B", d, NO_FLAG) for d in (4, 5)])
    highs = {2: 99.0, 3: 99.0, 4: 99.0, 5: 99.0, 9: 12.0}
    clean = bars_df(spark, [(r.ticker, r.bar_date, 10.0, highs[r.bar_date.day], 9.0, 10.0, 1) for r in ind.collect()])
    picks = bt.picks_common_start(ind, clean)
    rows = {r.cal_date: (r.ticker, r.tier, r.peak_date, r.return_pct) for r in picks.collect()}
    assert rows == {day(4): ("A", "Diamond Pick", day(9), pytest.approx(20.0)), day(5): ("A", "Diamond Pick", day(9), pytest.approx(20.0)),
                    day(9): ("A", "Diamond Pick", None, None)}


def graded_picks(spark):
    return spark.createDataFrame([("A", day(2), "Diamond Pick", 10.0), ("A", day(3), "Silver Pick", -10.0), ("B", day(3), "Silver Pick", None),
                                  ("B", day(3), "Golden Pick", 4.0), ("C", day(3), "Golden Pick", 6.0)],
                                 "ticker string, bar_date date, tier string, return_pct double")


def test_grades_by_tier_by_ticker_and_by_both(spark):
    rows = {(r.grouping, r.ticker, r.tier): (r.total_picks, r.winning_picks, r.losing_picks, r.win_rate, r.avg_return)
            for r in bt.pick_performance_sets(graded_picks(spark)).collect()}
    assert len(rows) == 3 + 3 + 5
    assert rows["tier", None, "Silver Pick"] == (2, 0, 1, 0.0, -10.0)
    assert rows["ticker", "A", None] == (2, 1, 1, 50.0, 0.0)
    assert rows["ticker_tier", "B", "Silver Pick"] == (1, 0, 0, 0.0, None)


def test_daily_returns_are_means_per_tier(spark):
    assert found(bt.daily_tier_returns(graded_picks(spark)), "bar_date", "diamond", "golden", "silver") == [
        (day(2), 10.0, 0.0, 0.0), (day(3), 0.0, 5.0, -10.0)]


def test_closes_are_counted_back_over_missing_ones(spark):
    bars = table(spark, ("A", 2, dict(close=10.0)), ("A", 3, dict(close=11.0)), ("A", 4, dict(close=None)), ("A", 5, dict(close=13.0)),
                 ("B", 4, {}), ("B", 5, {}))
    assert found(lookback_closes(bars, (1, 2, 3)), "ticker", "latest_date", "close_1", "close_2", "close_3") == [
        ("A", day(5), 13.0, 11.0, 10.0)]


def test_keys_loaded_once_are_current(spark):
    loads = spark.createDataFrame([(1, dt.datetime(2024, 1, 2, 9), "x"), (2, dt.datetime(2024, 1, 2, 9), "y"), (2, dt.datetime(2024, 1, 3, 9), "y")],
                                  "customer_id long, load_timestamp timestamp, name string")
    assert found(single_versions(loads), "customer_id", "name", "start_date", "end_date", "is_current") == [(1, "x", day(2), None, True)]


def test_profile_counts_values_of_each_side(spark):
    ledger = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "id int, note string")
    file = spark.createDataFrame([("1", "NULL"), ("2", ""), ("3", "c")], "id string, note string")
    assert found(column_profile(ledger, file), "origin", "column_name", "non_null", "data_type") == [
        ("file", "id", 3, "string"), ("file", "note", 1, "string"), ("table", "id", 2, "int"), ("table", "note", 2, "string")]
