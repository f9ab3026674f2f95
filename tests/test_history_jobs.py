"""Saved histories, gap and conflict checks, and holding-period risk, on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import BAR_SCHEMA, wave_bars
from tickwise.operators.backtest import signal_triggers
from tickwise.plans import market, quality_checks

DAYS = [dt.date(2024, 1, d) for d in range(1, 13)]


def history(spark, folder, rows):
    """``rows``: (file, ticker, day index, close)."""
    full = [(f"history/{f}.csv", DAYS[d], t, c, c, c, c, 10) for f, t, d, c in rows]
    spark.createDataFrame(full, "source_file string, bar_date date, ticker string, close double, high double, low double, "
                                "open double, volume bigint").write.parquet(f"{folder}/bar_history.parquet")
    return folder


def test_conflict_stretches_end_at_an_equal_close_only(spark, scratch):
    a = [("a", "X", d, 10.0) for d in (0, 1, 2, 4, 5, 6)] + [("a", "X", 3, None)]
    b = [("b", "X", 0, 20.0), ("b", "X", 1, 5.0), ("b", "X", 3, 9.0), ("b", "X", 4, 11.0), ("b", "X", 5, 10.0), ("b", "X", 6, 12.0)]
    found = quality_checks.history_price_conflicts(spark, history(spark, scratch, a + b)).orderBy("first_date").collect()
    assert [tuple(r) for r in found] == [("X", "history/a.csv", "history/b.csv", DAYS[0], DAYS[4], 3, 0.5, 2.0),
                                         ("X", "history/a.csv", "history/b.csv", DAYS[6], DAYS[6], 1, 1.2, 1.2)]


def test_missing_ranges_start_after_the_first_bar(spark, scratch):
    rows = [("a", "FULL", d, 1.0) for d in (0, 1, 2, 5, 6, 7)] + [("a", "GAPS", 1, 1.0), ("a", "GAPS", 5, 1.0), ("a", "GAPS", 6, None)]
    history(spark, scratch, rows)
    members = [("a", "FULL"), ("a", "GAPS"), ("a", "GAPS"), ("a", "NONE"), ("z", "FULL")]
    spark.createDataFrame(members, "basket string, ticker string").write.parquet(f"{scratch}/basket_members.parquet")
    found = quality_checks.missing_bar_ranges(spark, scratch).orderBy("ticker", "first_date").collect()
    assert [tuple(r) for r in found] == [("a", "GAPS", DAYS[2], DAYS[2], 1, False), ("a", "GAPS", DAYS[6], DAYS[7], 2, False),
                                         ("a", "NONE", DAYS[0], DAYS[7], 6, True)]


def test_holding_periods_sell_at_the_last_close(spark, scratch, monkeypatch):
    closes = {0: 100.0, 1: 90.0, 4: 110.0, 7: 120.0}
    history(spark, scratch, [("a", "X", d, c) for d, c in closes.items()])
    picks = spark.createDataFrame([("X", DAYS[0], "Golden Pick", 100.0), ("X", DAYS[7], "Golden Pick", 120.0)],
                                  "ticker string, bar_date date, tier string, close double")
    monkeypatch.setattr(quality_checks, "historical_picks", lambda *_: picks)
    found = quality_checks.tier_risk_by_holding_period(spark, scratch, (3, 5)).orderBy("holding_days").collect()
    assert [tuple(r) for r in found] == [("Golden Pick", 3, 1, 0.0, -10.0, None, -10.0, -10.0),
                                         ("Golden Pick", 5, 1, 100.0, 10.0, None, 10.0, -10.0)]


def test_one_missing_volume_leaves_the_surge_mean(spark):
    """Only the volume surge supports the last row's signal; one of its 20 volumes is missing."""
    start, rows = dt.date(2024, 1, 1), []
    for i in range(25):
        volume = None if i == 20 else 1000 if i == 24 else 10
        rows.append(("X", start + dt.timedelta(i), 10.0, 58.0, 2.0, 1.0, -20.0, 500.0, 5.0, 5.0, volume, 1.0, 11.0, i))
    ind = spark.createDataFrame(rows, "ticker string, bar_date date, close double, rsi double, macd double, macd_signal double, "
                                "williams_r double, cci double, obv double, obv_prev double, volume bigint, one double, "
                                "fwd_high double, _day int")
    ind = ind.withColumns({c: F.col("one") for c in ("rsi_prev", "macd_prev", "williams_r_prev", "cci_prev", "sma20", "sma50",
                                                     "sma200", "mfi", "ad_line")}).withColumn("_day", F.unix_date("bar_date"))
    found = signal_triggers(ind).collect()
    assert [(r["signal"], r["bar_date"], r["won"]) for r in found] == [("signal_1", start + dt.timedelta(24), True)]


def test_period_bound_reaches_the_scan(spark, data_root):
    plan = market.trailing_period_bars(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "PushedFilters" in line and "volume" in line)
    assert "LessThanOrEqual(bar_date" in scan and "GreaterThan(bar_date" in scan


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_waves_reach_every_indicator(spark):
    """A hand-checked constant: SMA20 of the made-up series is the mean of its last 20 closes."""
    from tickwise.operators.indicators import indicators
    rows = wave_bars("X", 60)
    last = indicators(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy(F.desc("bar_date")).first()
    closes, highs, lows = ([r[i] for r in rows] for i in (2, 3, 4))
    assert last["sma20"] == pytest.approx(sum(closes[-20:]) / 20) and last["sma50"] == pytest.approx(sum(closes[-50:]) / 50)
    top, bottom = max(highs[-14:]), min(lows[-14:])
    assert last["williams_r"] == pytest.approx((top - closes[-1]) / (top - bottom) * -100)
    typical = [(c + h + low) / 3 for c, h, low in zip(closes, highs, lows)]
    mean = sum(typical[-20:]) / 20
    spread = sum(abs(t - mean) for t in typical[-20:]) / 20
    assert last["cci"] == pytest.approx((typical[-1] - mean) / (0.015 * spread))
    flows = [(t * r[6], t - p) for t, p, r in zip(typical[-14:], typical[-15:-1], rows[-14:])]
    up, down = sum(f for f, d in flows if d > 0), sum(f for f, d in flows if d < 0)
    assert last["mfi"] == pytest.approx(100 - 100 / (1 + up / down))
    steps = [(c > p) - (c < p) for c, p in zip(closes[1:], closes)]
    assert last["obv"] == rows[0][6] + sum(s * r[6] for s, r in zip(steps, rows[1:]))
    spans = [((c - low) - (h - c)) / (h - low) * r[6] for c, h, low, r in zip(closes, highs, lows, rows)]
    assert last["ad_line"] == pytest.approx(sum(spans))
