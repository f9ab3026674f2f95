"""Threshold edges, tiers, forward peaks and backtest starts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import bars_df, wave_bars, weekdays
from tickwise.operators import backtest as bt
from tickwise.operators import screening as scr
from tickwise.operators.bars import with_day
from tickwise.operators.indicators import forward_peak, indicators, peak_columns, series_window

IND = ("ticker string, bar_date date, close double, rsi double, rsi_prev double, williams_r double, "
       "williams_r_prev double, macd double, macd_prev double, macd_signal double, cci double, obv double, "
       "obv_prev double, surge boolean")


def one(spark, **v):
    base = dict(ticker="T.NS", bar_date=dt.date(2022, 1, 3), close=10.0, rsi=50.0, rsi_prev=40.0,
                williams_r=-50.0, williams_r_prev=-60.0, macd=1.0, macd_prev=0.5, macd_signal=0.5, cci=0.0,
                obv=10.0, obv_prev=5.0, surge=False)
    base.update(v)
    return spark.createDataFrame([tuple(base[k] for k in base)], IND)


@pytest.mark.parametrize("rsi,expected", [(55.0, True), (54.999, False), (70.0, True)])
def test_rsi_flag_floor_is_closed(spark, rsi, expected):
    row = scr.with_momentum_flags(one(spark, rsi=rsi, rsi_prev=rsi - 1)).first()
    assert row.f_rsi is expected


@pytest.mark.parametrize("cci,expected", [(200.0, False), (-200.0, False), (199.9, True)])
def test_cci_band_is_open(spark, cci, expected):
    assert scr.with_momentum_flags(one(spark, cci=cci)).first().f_cci is expected


def test_null_operands_make_flags_false(spark):
    row = scr.with_momentum_flags(one(spark, rsi=60.0, rsi_prev=None, macd_prev=None)).first()
    assert row.f_rsi is False and row.f_macd is False


@pytest.mark.parametrize("rsi,wr,expected", [
    (55.0, -22.0, "Signal 1"), (60.0, -16.0, "Signal 1"), (60.0, -15.0, None),
    (60.01, -20.0, None), (60.01, -19.9, "Signal 2"), (65.0, -9.0, "Signal 2"),
    (65.01, -16.0, None), (70.0, -2.0, "Signal 3"), (70.01, -5.0, None)])
def test_signal_band_bounds(spark, rsi, wr, expected):
    df = one(spark, rsi=rsi, williams_r=wr).withColumn("signal", scr.fired_signal())
    assert df.first().signal == expected


def test_signal_needs_confirmation(spark):
    df = one(spark, rsi=57.0, williams_r=-20.0, cci=250.0, obv=1.0, obv_prev=2.0, surge=False)
    assert df.withColumn("s", scr.fired_signal()).first().s is None
    df = one(spark, rsi=57.0, williams_r=-20.0, cci=250.0, obv=1.0, obv_prev=2.0, surge=True)
    assert df.withColumn("s", scr.fired_signal()).first().s == "Signal 1"


def test_tiers_and_descriptions(spark):
    df = one(spark, rsi=60.0, rsi_prev=58.0, williams_r=-10.0, williams_r_prev=-15.0)
    row = scr.classify(df).first()
    assert row.condition_count == 3 and row.tier == "Diamond Pick"
    assert row.conditions == ("RSI >= 55 & Increasing, Williams %R >= -22 & Increasing, "
                              "MACD > Signal & Increasing, CCI within thresholds")
    none = scr.classify(one(spark, macd=-1.0, cci=500.0)).first()
    assert none.tier == "None" and none.conditions == ""
    four = scr.classify(one(spark, rsi=60.0, williams_r=-10.0), with_cci=True).first()
    assert four.condition_count == 4 and four.tier == "Diamond Pick"


def _peaks(spark, rows):
    df = with_day(bars_df(spark, rows))
    return df.withColumn("_p", forward_peak(series_window(["ticker"]))) \
        .select("bar_date", *peak_columns(F.col("_p"))).orderBy("bar_date").collect()


def test_friday_peak_sees_monday_to_wednesday_and_ties_take_earliest(spark):
    fri = dt.date(2024, 1, 5)
    days = [fri] + weekdays(dt.date(2024, 1, 8), 4)  # Mon..Thu
    highs = [10.0, 12.0, 15.0, 15.0, 99.0]  # Thursday is six days after Friday
    rows = [("P.NS", d, 10.0, h, 9.0, 10.0, 1) for d, h in zip(days, highs)]
    first = _peaks(spark, rows)[0]
    assert first.peak_price == 15.0 and first.peak_date == dt.date(2024, 1, 9)
    assert first.return_pct == pytest.approx(50.0)


def test_last_bar_has_no_peak_and_counts_neither_way(spark):
    rows = [("L.NS", d, 10.0, 11.0, 9.0, 10.0, 1) for d in weekdays(dt.date(2024, 1, 1), 3)]
    assert _peaks(spark, rows)[-1].return_pct is None
    picks = spark.createDataFrame([("L.NS", "Silver Pick", dt.date(2024, 1, 3), None), ("L.NS", "Silver Pick",
                                   dt.date(2024, 1, 2), 5.0)], "ticker string, tier string, bar_date date, "
                                  "return_pct double")
    g = bt.pick_performance(picks).first()
    assert (g.total_picks, g.winning_picks, g.losing_picks) == (2, 1, 0)
    assert g.win_rate == 50.0 and g.loss_rate == 0.0 and g.avg_loss == 0.0 and g.avg_return == 5.0


@pytest.mark.parametrize("n,has_start,candidates", [(199, False, 0), (200, True, 0), (201, True, 1)])
def test_start_needs_sma200(spark, n, has_start, candidates):
    ind = indicators(bars_df(spark, wave_bars("S.NS", n)))
    starts = bt.backtest_start(ind).collect()
    assert bool(starts) is has_start
    after = bt.with_start(ind).where(F.col("bar_date") > F.col("start_date")).count()
    assert after == candidates


def test_zero_rows_for_a_signal_that_never_fired(spark):
    trig = spark.createDataFrame([("signal_1", "A.NS", dt.date(2024, 1, 2), 1.0, True)],
                                 "signal string, ticker string, bar_date date, close double, won boolean")
    starts = spark.createDataFrame([("A.NS", dt.date(2023, 1, 2)), ("B.NS", dt.date(2023, 1, 2))],
                                   "ticker string, start_date date")
    rows = {(r.signal, r.ticker): (r.total_triggers, r.winning_triggers, r.win_pct)
            for r in bt.signal_performance(trig, starts).collect()}
    assert rows[("signal_1", "A.NS")] == (1, 1, 100.0)
    assert ("signal_1", "B.NS") not in rows
    assert rows[("signal_2", "B.NS")] == (0, 0, 0.0) and rows[("signal_3", "A.NS")] == (0, 0, 0.0)


def test_cumulative_growth_divides_percent(spark):
    daily = spark.createDataFrame([(dt.date(2024, 1, 1), 10.0, 0.0, -50.0), (dt.date(2024, 1, 2), 10.0, 0.0, 100.0)],
                                  "bar_date date, diamond double, golden double, silver double")
    got = {(r.tier, r.bar_date): r.growth for r in bt.cumulative_tier_returns(daily).collect()}
    assert got[("diamond", dt.date(2024, 1, 2))] == pytest.approx(1.21)
    assert got[("silver", dt.date(2024, 1, 2))] == pytest.approx(1.0)
