"""Technical indicators over keyed daily bar series.

Periods count rows (bars of the series), not calendar days. Rolling values
are NULL until their frame holds the full number of non-NULL inputs.

Plan shape: the exponential recurrences (MACD, its signal line and the RSI
smoothings) have no window form, so :func:`indicators` computes a series in one
grouped pass over arrays, after one exchange by the series keys. A frame of
``n`` rows is combined from ``n`` shifted arrays there, in row order, which
gives the same digits as a window frame at a fraction of its cost. Jobs that
need frame aggregates alone (moving averages, Williams %R, money flow, CCI,
OBV, A/D, volume mean) take them from :func:`native_indicators`, as window
expressions over one specification and without Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.bars import DAY, with_day


@dataclass(frozen=True)
class IndicatorParams:
    sma_periods: tuple[int, ...] = (20, 50, 200)
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    rsi_period: int = 14
    williams_period: int = 14
    mfi_period: int = 14
    cci_period: int = 20
    cci_constant: float = 0.015
    volume_period: int = 20
    surge_factor: float = 1.5
    obv_seed: str = "volume"  # "volume": first row starts at its volume; "zero": at 0
    peak_days: int = 5  # forward peak window, calendar days after the bar


DEFAULT = IndicatorParams()

# The grouped function is shipped to executors by value, so Python workers
# need pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INDICATOR_COLUMNS = ("sma20", "sma50", "sma200", "macd", "macd_signal", "rsi", "williams_r",
                     "mfi", "cci", "obv", "ad_line")


def series_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(DAY)


def typical_price() -> Column:
    return (F.col("high") + F.col("low") + F.col("close")) / 3


def forward_peak(w: Window, days: int = 5) -> Column:
    """Struct (high, -day) of the best high in the next ``days`` calendar days;
    the negated day makes ties pick the earliest date. Rows without a high
    contribute nothing, so a frame holding no high gives NULL."""
    peak_frame = w.rangeBetween(1, days)
    return F.max(F.when(F.col("high").isNotNull(), F.struct(F.col("high").alias("h"), (-F.col(DAY)).alias("d")))) \
        .over(peak_frame)


def peak_columns(peak: Column, include_fwd_high: bool = True) -> list[Column]:
    """fwd_high (best high ahead, whatever the close), then peak_price, peak_date and
    return_pct, all NULL without a high ahead or without a usable close."""
    ok = peak.isNotNull() & F.col("close").isNotNull() & (F.col("close") != 0)
    price = F.when(ok, peak["h"])
    cols = [peak["h"].alias("fwd_high")] if include_fwd_high else []
    return cols + [price.alias("peak_price"),
                   F.when(ok, F.date_from_unix_date(-peak["d"])).alias("peak_date"),
                   F.when(ok, (price - F.col("close")) / F.col("close") * 100).alias("return_pct")]


def _complete(n: int, col: str) -> Column:
    """The last ``n`` rows exist and none has a NULL ``col``: the newest NULL
    (tracked as a running maximum of its row number) lies at least ``n`` rows
    back. Running frames cost O(1) a row, unlike a sliding count."""
    return (F.col("_rn") >= n) & (F.coalesce(F.col("_rn") - F.col(f"_null_{col}"), F.lit(n)) >= n)


def native_indicators(bars: DataFrame, keys: Sequence[str] = ("ticker",), p: IndicatorParams = DEFAULT,
                      with_peaks: bool = False, with_volume: bool = False, with_lags: bool = True) -> DataFrame:
    """Every frame-aggregate indicator as native window expressions over one
    ``partitionBy(keys).orderBy(day)`` specification (one exchange, one sort).

    Sliding aggregates are evaluated only where needed: completeness of a
    frame comes from running NULL markers, so each row pays for the averages,
    extremes and sums of its frames but not for counting them. Unused columns
    are pruned by the optimizer when a caller selects a subset.
    """
    keys = list(keys)
    if DAY not in bars.columns:
        bars = with_day(bars)
    w = series_window(keys)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    c, h, l, v = F.col("close"), F.col("high"), F.col("low"), F.col("volume")
    tp = typical_price()

    s0 = bars.select("*", F.row_number().over(w).alias("_rn"), tp.alias("_tp"),
                     F.lag(tp).over(w).alias("_tp_prev"), F.lag("close").over(w).alias("_close_prev"))
    tp, tp_prev, close_prev = F.col("_tp"), F.col("_tp_prev"), F.col("_close_prev")
    flow = tp * v
    pos = F.when(tp > tp_prev, flow).otherwise(F.lit(0.0))
    neg = F.when(tp < tp_prev, flow).otherwise(F.lit(0.0))
    vol0 = F.coalesce(v, F.lit(0))
    start = vol0 if p.obv_seed == "volume" else F.lit(0)
    step = (F.when(F.col("_rn") == 1, start).when(c > close_prev, vol0).when(c < close_prev, -vol0)
            .otherwise(F.lit(0)))
    mult = F.coalesce(F.when(h != l, ((c - l) - (h - c)) / (h - l)), F.lit(0.0))
    s1 = s0.select("*", pos.alias("_pos"), neg.alias("_neg"),
                   F.sum(step).over(running).cast("double").alias("obv"),
                   F.when(v.isNotNull(), F.sum(F.when(v.isNotNull(), mult * v)).over(running)).alias("ad_line"))
    markers = {name: F.max(F.when(F.col(src).isNull(), F.col("_rn"))).over(running).alias(f"_null_{name}")
               for name, src in (("close", "close"), ("high", "high"), ("low", "low"), ("volume", "volume"),
                                 ("tp", "_tp"), ("pos", "_pos"), ("neg", "_neg"))}
    s2 = s1.select("*", *markers.values())

    def frame(n):
        return w.rowsBetween(-(n - 1), 0)

    cols = [F.when(_complete(n, "close"), F.avg("close").over(frame(n))).alias(f"sma{n}") for n in p.sma_periods]
    wp = p.williams_period
    hi = F.when(_complete(wp, "high"), F.max("high").over(frame(wp)))
    lo = F.when(_complete(wp, "low"), F.min("low").over(frame(wp)))
    cols.append(F.when(hi != lo, F.lit(-100.0) * (hi - c) / (hi - lo)).alias("williams_r"))
    mp = p.mfi_period
    ok = _complete(mp, "pos") & _complete(mp, "neg")
    pos_sum, neg_sum = F.sum("_pos").over(frame(mp)), F.sum("_neg").over(frame(mp))
    cols.append(F.when(ok & (neg_sum != 0), F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + pos_sum / neg_sum))
                .alias("mfi"))
    cp = p.cci_period
    tps = F.collect_list("_tp").over(frame(cp))
    mean = F.aggregate(tps, F.lit(0.0), lambda acc, x: acc + x) / cp
    mad = F.aggregate(tps, F.lit(0.0), lambda acc, x: acc + F.abs(x - mean)) / cp
    flat = F.array_max(tps) == F.array_min(tps)
    cols.append(F.when(_complete(cp, "tp") & ~flat, (tp - mean) / (F.lit(p.cci_constant) * mad)).alias("cci"))
    if with_volume:
        vp = p.volume_period
        vmean = F.when(_complete(vp, "volume"), F.avg("volume").over(frame(vp)))
        cols += [vmean.alias("vol_mean20"),
                 F.coalesce(v > F.lit(p.surge_factor) * vmean, F.lit(False)).alias("surge")]
    if with_peaks:
        cols.append(forward_peak(w, p.peak_days).alias("_peak"))
    if with_lags:
        cols += [F.lag("obv").over(w).alias("obv_prev"), F.lag("ad_line").over(w).alias("ad_line_prev")]
    helpers = ["_rn", "_tp", "_tp_prev", "_close_prev", "_pos", "_neg", *[f"_null_{n}" for n in markers]]
    s3 = s2.select("*", *cols).drop(*helpers)
    if with_lags:
        s3 = s3.select("*", F.lag("williams_r").over(w).alias("williams_r_prev"),
                       F.lag("cci").over(w).alias("cci_prev"))
    if with_peaks:
        s3 = s3.select("*", *peak_columns(F.col("_peak"))).drop("_peak")
    return s3


def ema(values: pd.Series, alpha: float, min_periods: int = 0) -> pd.Series:
    """Exponential average in row order: starts at the first non-NULL value; a
    NULL input repeats the average and the next value weighs the old average
    by (1 - alpha)^(k+1) after k NULLs. NULL until ``min_periods`` values."""
    return values.ewm(alpha=alpha, adjust=False, min_periods=min_periods).mean()


def rolling(values: np.ndarray, n: int, combine=np.add) -> np.ndarray:
    """``combine`` over each row and the ``n - 1`` before it, in row order; NaN where one of them is missing."""
    out = np.full(len(values), np.nan)
    frames = len(values) - n + 1
    if frames > 0:
        total = values[:frames].copy()
        for i in range(1, n):
            combine(total, values[i:i + frames], out=total)
        out[n - 1:] = total
    return out


def previous(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[np.nan], values[:-1]])


def _channel_index(tp: np.ndarray, p: IndicatorParams) -> np.ndarray:
    n, frames = p.cci_period, max(len(tp) - p.cci_period + 1, 0)
    mean, spread = rolling(tp, n) / n, np.full(len(tp), np.nan)
    centre, apart = mean[len(tp) - frames:], np.zeros(frames)
    for i in range(n):
        apart += np.abs(tp[i:i + frames] - centre)
    spread[len(tp) - frames:] = apart
    flat = rolling(tp, n, np.maximum) == rolling(tp, n, np.minimum)
    return np.where(flat, np.nan, (tp - mean) / (p.cci_constant * (spread / n)))


def _peaks_ahead(day: np.ndarray, close: np.ndarray, high: np.ndarray, days: int) -> dict[str, np.ndarray]:
    """The columns of :func:`peak_columns`; a calendar day has one bar, so ``days`` rows ahead hold the whole frame."""
    best, at = np.full(len(day), np.nan), np.full(len(day), np.nan)
    for ahead in range(1, min(days, len(day) - 1) + 1):
        here, there = slice(None, -ahead), slice(ahead, None)
        better = (day[there] - day[here] <= days) & ~np.isnan(high[there]) & ~(best[here] >= high[there])
        best[here], at[here] = np.where(better, high[there], best[here]), np.where(better, day[there], at[here])
    usable = ~np.isnan(close) & (close != 0)
    price = np.where(usable, best, np.nan)
    return {"fwd_high": best, "peak_price": price, "peak_date": np.where(usable, at, np.nan), "return_pct": (price - close) / close * 100}


def _frame_indicators(day: np.ndarray, close: np.ndarray, high: np.ndarray, low: np.ndarray, volume: np.ndarray,
                      p: IndicatorParams, wanted: frozenset[str]) -> dict[str, np.ndarray]:
    """The ``wanted`` columns of :func:`native_indicators` for one series in date order."""
    out: dict[str, np.ndarray] = {}
    traded, tp = np.nan_to_num(volume), (high + low + close) / 3
    for n in p.sma_periods:
        if f"sma{n}" in wanted:
            out[f"sma{n}"] = rolling(close, n) / n
    if wanted & {"williams_r", "williams_r_prev"}:
        top, bottom = rolling(high, p.williams_period, np.maximum), rolling(low, p.williams_period, np.minimum)
        out["williams_r"] = np.where(top != bottom, -100.0 * (top - close) / (top - bottom), np.nan)
    if "mfi" in wanted:
        before, flow = previous(tp), tp * volume
        gained, lost = (rolling(np.where(moved, flow, 0.0), p.mfi_period) for moved in (tp > before, tp < before))
        out["mfi"] = np.where(lost != 0, 100.0 - 100.0 / (1.0 + gained / lost), np.nan)
    if wanted & {"cci", "cci_prev"}:
        out["cci"] = _channel_index(tp, p)
    if wanted & {"obv", "obv_prev"}:
        before = previous(close)
        steps = (np.where(close > before, traded, 0) - np.where(close < before, traded, 0)).astype("int64")
        steps[:1] = traded[:1] if p.obv_seed == "volume" else 0
        out["obv"] = np.cumsum(steps).astype("float64")
    if wanted & {"ad_line", "ad_line_prev"}:
        place = ((close - low) - (high - close)) / (high - low)
        line = np.cumsum(np.where((high != low) & ~np.isnan(place), place, 0.0) * traded)
        out["ad_line"] = np.where(np.isnan(volume), np.nan, line + 0.0)
    if wanted & {"vol_mean20", "surge"}:
        out["vol_mean20"] = rolling(volume, p.volume_period) / p.volume_period
        out["surge"] = volume > p.surge_factor * out["vol_mean20"]
    if wanted & {*PEAKS}:
        out |= _peaks_ahead(day, close, high, p.peak_days)
    return out | {f"{c}_prev": previous(out[c]) for c in LAGGED if f"{c}_prev" in wanted}


def _surge_since(start: int, volume: np.ndarray, p: IndicatorParams) -> np.ndarray:
    """Whether a volume exceeds its mean by the surge factor, the mean being taken over a full frame of rows from
    ``start`` on, of which some may lack a volume."""
    later, out = volume[start:], np.zeros(len(volume), dtype=bool)
    traded, known = rolling(np.nan_to_num(later), p.volume_period), rolling((~np.isnan(later)).astype("float64"), p.volume_period)
    out[start:] = later > p.surge_factor * (traded / known)
    return out


def _series_function(p: IndicatorParams, names: list[str], computed: frozenset[str], integer_columns: frozenset[str]):
    """Grouped function that gives one series the columns ``names``, of which it works out ``computed``."""
    fast, slow, sig = (2.0 / (p.macd_fast + 1), 2.0 / (p.macd_slow + 1), 2.0 / (p.macd_signal + 1))
    rsi_alpha, rsi_min = 1.0 / p.rsi_period, p.rsi_period
    needed = computed | (frozenset(START_COLUMNS) if computed & {"start_date", "backtest_surge"} else frozenset())

    def average(values: np.ndarray, alpha: float, min_periods: int = 0) -> np.ndarray:
        return ema(pd.Series(values), alpha, min_periods).to_numpy()

    def series(pdf: pd.DataFrame) -> pd.DataFrame:
        if not pdf[DAY].is_monotonic_increasing:
            pdf = pdf.sort_values(DAY, kind="stable", ignore_index=True)
        close, day = pdf["close"].to_numpy("float64"), pdf[DAY].to_numpy()
        macd = average(close, fast) - average(close, slow)
        change = close - previous(close)
        gain, loss = (average(np.maximum(moved, 0.0), rsi_alpha, rsi_min) for moved in (change, -change))
        with np.errstate(all="ignore"):
            rsi = 100.0 - 100.0 / (1.0 + gain / loss)
            out = {"macd": macd, "macd_signal": average(macd, sig), "rsi": rsi, "macd_prev": previous(macd), "rsi_prev": previous(rsi)}
            if needed - {*SMOOTHED}:
                values = [pdf[c].to_numpy("float64") for c in ("close", "high", "low", "volume")]
                out |= _frame_indicators(day, *values, p, needed)
            if computed & {"start_date", "backtest_surge"}:
                ready = np.logical_and.reduce([~np.isnan(out[c]) for c in START_COLUMNS])
                start = int(ready.argmax()) if ready.any() else len(day)
                out["start_date"] = np.full(len(day), day[start] if start < len(day) else np.nan)
                if "backtest_surge" in computed:
                    out["backtest_surge"] = _surge_since(start, values[3], p)
        out["last_date"] = np.full(len(day), day[-1])
        columns = {c: out[c] if c in computed else pdf[c] for c in names}
        return pd.DataFrame({c: pd.Series(v).astype("Int64") if c in integer_columns else v for c, v in columns.items()})

    return series


SMOOTHED = ("macd", "macd_signal", "rsi", "macd_prev", "rsi_prev")
LAGGED = ("obv", "ad_line", "williams_r", "cci")
PEAKS = ("fwd_high", "peak_price", "peak_date", "return_pct")
# Indicators a backtest needs before a series may start.
START_COLUMNS = ("sma200", "rsi", "mfi", "macd", "williams_r", "cci")


def indicators(bars: DataFrame, keys: Sequence[str] = ("ticker",), params: IndicatorParams = DEFAULT,
               with_peaks: bool = False, with_volume: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """The indicator table: one row per bar with SMAs, MACD and signal, RSI,
    Williams %R, MFI, CCI, OBV and A/D, plus previous-row values used by the
    screens (``*_prev``). ``with_peaks`` adds the forward peak of each bar and
    ``with_volume`` the 20-bar volume mean and surge flag.

    ``start_date`` is the first date of the series on which every indicator a
    backtest needs is present; ``last_date`` is the date of its last row, and
    ``backtest_surge`` the surge flag with a mean that begins at the start date.
    These two come with ``with_peaks`` or by name. ``columns`` names the input and frame columns
    to keep beside the close and the smoothed ones. Spark cannot prune through
    the grouped function, so columns left out here are never computed. Dates
    pass through it as day numbers.

    Input must hold one row per (keys, bar_date). Results of a row depend only
    on that row and earlier rows of its series (forward peaks excepted), so
    appending bars never changes earlier rows.
    """
    keys = list(keys)
    if DAY not in bars.columns:
        bars = with_day(bars)
    frames = ["obv", "ad_line", *[f"sma{n}" for n in params.sma_periods], "williams_r", "mfi", "cci",
              *["vol_mean20", "surge"] * with_volume, *[f"{c}_prev" for c in LAGGED], *PEAKS * with_peaks]
    extra = ("last_date", "backtest_surge")
    with_start = {*START_COLUMNS} <= {*frames, *SMOOTHED}
    wanted = {*frames, *["start_date"] * with_start, *extra * with_peaks} if columns is None else {*columns}
    computed = ([c for c in frames if c in wanted] + [*SMOOTHED] + ["start_date"] * (with_start and "start_date" in wanted)
                + [c for c in extra if c in wanted])
    kept = [f for f in bars.schema.fields if f.name != "bar_date" and (columns is None or f.name in {*keys, DAY, "close", *columns})]
    read = {f.name for f in kept} | ({"high", "low", "volume"} if len(computed) > len(SMOOTHED) else set())
    dates = [f.name for f in kept if isinstance(f.dataType, T.DateType)]
    staged = bars.select(*[F.unix_date(c).alias(c) if c in dates else c for c in bars.columns if c in read])

    kinds = {"surge": T.BooleanType(), "backtest_surge": T.BooleanType(), "peak_date": T.IntegerType(),
             "start_date": T.IntegerType(), "last_date": T.IntegerType()}
    out_schema = T.StructType([T.StructField(f.name, T.IntegerType() if f.name in dates else f.dataType, True) for f in kept]
                              + [T.StructField(c, kinds.get(c, T.DoubleType()), True) for c in computed])
    integer_columns = frozenset(f.name for f in out_schema.fields
                                if isinstance(f.dataType, (T.LongType, T.IntegerType)) and f.name != DAY)
    series = _series_function(params, out_schema.names, frozenset(computed), integer_columns)
    dates += [c for c in ("peak_date", "start_date", "last_date") if c in computed]
    return (staged.groupBy(*keys).applyInPandas(series, out_schema)
            .withColumns({c: F.date_from_unix_date(c) for c in dates} | {"bar_date": F.date_from_unix_date(DAY)}))
