"""Indicator edge cases computed by hand."""

import datetime as dt
import math

import pandas as pd
import pytest

from helpers import bars_df, wave_bars, weekdays
from tickwise.operators.backtest import signal_triggers, trim_warmup, with_backtest_surge
from tickwise.operators.indicators import IndicatorParams, ema, indicators, native_indicators
from tickwise.operators.screening import latest_rows


def collect(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("ticker", "bar_date").collect()]


def test_ema_repeats_through_nulls():
    got = ema(pd.Series([None, 10.0, None, 20.0, 30.0], dtype="float64"), 0.25).tolist()
    assert math.isnan(got[0])
    assert got[1:] == pytest.approx([10.0, 10.0, 13.076923, 17.307692], abs=1e-6)


def test_flat_bars_have_no_oscillators(spark):
    days = weekdays(dt.date(2022, 1, 3), 30)
    rows = [("FLAT.NS", d, 101.35, 101.35, 101.35, 101.35, 500) for d in days]
    out = indicators(bars_df(spark, rows)).orderBy("bar_date").collect()
    assert all(r.rsi is None and r.williams_r is None and r.mfi is None and r.cci is None for r in out)
    assert all(r.macd == 0.0 and r.ad_line == 0.0 for r in out)


def test_rising_bars_rsi_100_and_no_mfi(spark):
    days = weekdays(dt.date(2021, 1, 4), 250)
    rows = [("UP.NS", d, 100.0 + i, 101.0 + i, 99.0 + i, 100.0 + i, 1000) for i, d in enumerate(days)]
    out = indicators(bars_df(spark, rows)).orderBy("bar_date").collect()
    assert [r.rsi for r in out[:14]] == [None] * 14
    assert all(r.rsi == 100.0 for r in out[14:])
    assert all(r.mfi is None for r in out)


@pytest.mark.parametrize("seed,expected", [("volume", [100, 300, 300, -100]), ("zero", [0, 200, 200, -200])])
def test_obv_seeds(spark, seed, expected):
    days = weekdays(dt.date(2022, 1, 3), 4)
    rows = [("OBV.NS", d, c, c, c, c, v) for d, c, v in zip(days, [10.0, 11.0, 11.0, 9.0], [100, 200, 300, 400])]
    out = indicators(bars_df(spark, rows), params=IndicatorParams(obv_seed=seed)).orderBy("bar_date").collect()
    assert [r.obv for r in out] == expected


def test_ad_line_null_volume_blanks_only_that_row(spark):
    days = weekdays(dt.date(2022, 1, 3), 3)
    rows = [("AD.NS", days[0], 12.0, 12.0, 10.0, 11.0, 100),
            ("AD.NS", days[1], 11.0, 12.0, 10.0, 11.0, None),
            ("AD.NS", days[2], 10.0, 12.0, 10.0, 11.0, 50)]
    out = indicators(bars_df(spark, rows)).orderBy("bar_date").collect()
    assert [r.ad_line for r in out] == [100.0, None, 50.0]


def test_rolling_windows_need_full_frames(spark):
    rows = wave_bars("W.NS", 60)
    out = indicators(bars_df(spark, rows)).orderBy("bar_date").collect()
    assert out[18].sma20 is None and out[19].sma20 is not None
    assert out[12].williams_r is None and out[13].williams_r is not None
    assert out[12].mfi is None and out[13].mfi is not None
    assert out[18].cci is None and out[19].cci is not None
    closes = [r[2] for r in rows]
    assert out[19].sma20 == pytest.approx(sum(closes[:20]) / 20)


def test_appending_bars_keeps_earlier_rows(spark):
    rows = wave_bars("A.NS", 240)
    cols = ["ticker", "bar_date", "sma20", "sma200", "macd", "macd_signal", "rsi", "williams_r", "mfi", "cci",
            "obv", "ad_line"]
    short = collect(indicators(bars_df(spark, rows[:220])), cols)
    longer = collect(indicators(bars_df(spark, rows)), cols)
    assert longer[:220] == short


def test_result_ignores_input_order_and_partitioning(spark):
    rows = wave_bars("A.NS", 120) + wave_bars("B.NS", 90)
    cols = ["ticker", "bar_date", "macd", "rsi", "cci", "obv", "ad_line"]
    base = collect(indicators(bars_df(spark, rows)), cols)
    shuffled = collect(indicators(bars_df(spark, list(reversed(rows))).repartition(5)), cols)
    assert base == shuffled


def test_nan_never_leaves_the_pandas_stage(spark):
    rows = wave_bars("N.NS", 40)
    rows[5] = rows[5][:2] + (None, None, None, None, None)
    out = indicators(bars_df(spark, rows))
    from pyspark.sql import functions as F
    nan_count = out.select(*[F.sum(F.isnan(c).cast("int")).alias(c) for c in
                             ("macd", "macd_signal", "rsi", "mfi", "cci", "williams_r")]).first()
    assert all(v == 0 for v in nan_count)


def test_a_series_takes_one_grouped_pass_with_the_digits_of_window_frames(spark):
    rows = [r for n in (1, 2, 13, 14, 19, 20, 21, 230) for r in wave_bars(f"L{n}.NS", n)]
    for i, missing in ((60, 2), (100, 3), (130, 4), (170, 6), (250, 3)):      # one missing close, high, low, volume, high
        rows[i] = (*rows[i][:missing], None, *rows[i][missing + 1:])
    bars = bars_df(spark, rows)
    found = indicators(bars, with_peaks=True, with_volume=True)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    frames = native_indicators(bars, with_peaks=True, with_volume=True)
    assert collect(found, frames.columns) == collect(frames, frames.columns)


def test_backtest_flags_come_with_the_series_and_need_no_sort(spark):
    """The bars are made up: every seventh volume is large, and some are missing."""
    rows = [r for n in (150, 260, 300) for r in wave_bars(f"L{n}.NS", n)]
    rows = [(*r[:6], None if i % 31 == 0 else r[6] * (3 if i % 7 == 0 else 1), *r[7:]) for i, r in enumerate(rows)]
    ind = indicators(bars_df(spark, rows), with_peaks=True)
    carried, windowed = signal_triggers(ind), signal_triggers(ind.drop("backtest_surge"))
    assert "Window" not in carried._jdf.queryExecution().executedPlan().toString()
    assert collect(carried, windowed.columns) == collect(windowed, windowed.columns)
    trimmed = trim_warmup(ind)
    flags = collect(trimmed, ["ticker", "bar_date", "backtest_surge"])
    assert flags == collect(with_backtest_surge(trimmed.drop("backtest_surge")), ["ticker", "bar_date", "backtest_surge"])
    assert {flag for _, _, flag in flags} == {True, False}
    last = ind.where("bar_date = last_date")
    assert collect(last, ["ticker", "close"]) == collect(latest_rows(ind), ["ticker", "close"])
