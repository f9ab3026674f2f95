"""Momentum screens, pick tiers, compound entry signals and chart zones.

All screens are plain column expressions over the indicator table (which
already carries each row's previous RSI, MACD, %R, CCI and OBV), so they add
no shuffle of their own. A flag is false whenever one of its operands is
NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MomentumRule:
    rsi_floor: float = 55.0
    williams_floor: float = -22.0
    cci_band: float = 200.0


RULE = MomentumRule()

# Tier names by number of conditions met, and the condition labels in order.
TIER_NAMES = {3: "Diamond Pick", 2: "Golden Pick", 1: "Silver Pick", 0: "None"}
CONDITION_LABELS = ("RSI >= 55 & Increasing", "Williams %R >= -22 & Increasing",
                    "MACD > Signal & Increasing", "CCI within thresholds")
NO_TIER = "None"


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def momentum_flags(rule: MomentumRule = RULE) -> dict[str, Column]:
    c = F.col
    return {
        "f_rsi": _flag((c("rsi") >= rule.rsi_floor) & (c("rsi") > c("rsi_prev"))),
        "f_wr": _flag((c("williams_r") >= rule.williams_floor) & (c("williams_r") > c("williams_r_prev"))),
        "f_macd": _flag((c("macd") - c("macd_signal") > 0) & (c("macd") > c("macd_prev"))),
        "f_cci": _flag((c("cci") > -rule.cci_band) & (c("cci") < rule.cci_band)),
    }


def with_momentum_flags(ind: DataFrame, rule: MomentumRule = RULE) -> DataFrame:
    return ind.withColumns(momentum_flags(rule))


def tier_of(count: Column, with_cci: bool = False) -> Column:
    top = count >= 3 if with_cci else count == 3
    return (F.when(top, TIER_NAMES[3]).when(count == 2, TIER_NAMES[2])
            .when(count == 1, TIER_NAMES[1]).otherwise(TIER_NAMES[0]))


def condition_count(with_cci: bool = False) -> Column:
    names = ["f_rsi", "f_wr", "f_macd"] + (["f_cci"] if with_cci else [])
    total = F.lit(0)
    for n in names:
        total = total + F.col(n).cast("int")
    return total


def describe_conditions() -> Column:
    """Labels of the true flags joined by ``, `` in fixed order; empty when none."""
    flags = ("f_rsi", "f_wr", "f_macd", "f_cci")
    return F.concat_ws(", ", *[F.when(F.col(f), F.lit(label)) for f, label in zip(flags, CONDITION_LABELS)])


def classify(ind: DataFrame, with_cci: bool = False, rule: MomentumRule = RULE) -> DataFrame:
    """Flags, condition_count, tier and conditions text on every row."""
    flagged = with_momentum_flags(ind, rule)
    count = condition_count(with_cci)
    return flagged.withColumns({"condition_count": count}).withColumns({
        "tier": tier_of(F.col("condition_count"), with_cci),
        "conditions": describe_conditions()})


def strict_screen(ind: DataFrame, rule: MomentumRule = RULE) -> DataFrame:
    """Rows meeting all four momentum conditions at once."""
    f = momentum_flags(rule)
    return ind.where(f["f_rsi"] & f["f_wr"] & f["f_macd"] & f["f_cci"])


def latest_rows(df: DataFrame, keys: Sequence[str] = ("ticker",), n: int = 1,
                rank_col: str | None = None) -> DataFrame:
    """The ``n`` newest rows of each series (``row_number`` over a descending date;
    Spark plans it as a per-group limit before the window)."""
    w = Window.partitionBy(*keys).orderBy(F.col("bar_date").desc())
    name = rank_col or "_recency"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def shortlist(ind: DataFrame, keys: Sequence[str] = ("ticker",), rule: MomentumRule = RULE) -> DataFrame:
    """Series whose own last bar earns a tier other than ``None``."""
    return classify(latest_rows(ind, keys), rule=rule).where(F.col("tier") != NO_TIER)


@dataclass(frozen=True)
class SignalBand:
    name: str
    rsi_low: float
    rsi_low_closed: bool
    rsi_high: float
    wr_low: float
    wr_low_closed: bool
    wr_high: float


# Compound entry signals: RSI band and Williams %R band (upper bounds closed).
SIGNAL_BANDS = (
    SignalBand("Signal 1", 55.0, True, 60.0, -22.0, True, -16.0),
    SignalBand("Signal 2", 60.0, False, 65.0, -20.0, False, -9.0),
    SignalBand("Signal 3", 65.0, False, 70.0, -16.0, False, -2.0),
)


def _above(col: Column, bound: float, closed: bool) -> Column:
    return col >= bound if closed else col > bound


def signal_confirmation(surge_col: str = "surge", rule: MomentumRule = RULE) -> Column:
    """Trend confirmation shared by all signals: MACD above its signal line and
    above zero, and one of CCI inside its band, OBV rising, or a volume surge."""
    c = F.col
    support = (_flag((c("cci") > -rule.cci_band) & (c("cci") < rule.cci_band))
               | _flag(c("obv") > c("obv_prev")) | _flag(c(surge_col)))
    return _flag((c("macd") > c("macd_signal")) & (c("macd") > 0)) & support


def fired_signal(names: Sequence[str] | None = None, surge_col: str = "surge",
                 rule: MomentumRule = RULE) -> Column:
    """Name of the signal that fires on the row (the RSI bands are disjoint), else NULL."""
    confirm = signal_confirmation(surge_col, rule)
    rsi, wr = F.col("rsi"), F.col("williams_r")
    out = None
    for i, band in enumerate(SIGNAL_BANDS):
        label = names[i] if names else band.name
        cond = _flag(_above(rsi, band.rsi_low, band.rsi_low_closed) & (rsi <= band.rsi_high)
                     & _above(wr, band.wr_low, band.wr_low_closed) & (wr <= band.wr_high)) & confirm
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def compound_signals(ind: DataFrame) -> DataFrame:
    """Rows of the full history where a compound signal fires; needs ``surge``."""
    return ind.withColumn("signal", fired_signal()).where(F.col("signal").isNotNull())


NOT_ENOUGH_DATA = "Not enough data for signal check"
NO_SIGNAL = "None of the new signals triggered"


def latest_signal_status(ind: DataFrame, chosen: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """For each chosen series, the signal its last bar fires (judged on the full
    history), else whether it is too short to judge or fired nothing."""
    keys = list(keys)
    last = latest_rows(ind.withColumn("_has_prev", F.col("macd_prev").isNotNull() | F.col("obv_prev").isNotNull()),
                       keys)
    last = last.join(chosen.select(*keys), keys, "left_semi")
    status = F.coalesce(fired_signal(), F.when(~F.col("_has_prev"), F.lit(NOT_ENOUGH_DATA)), F.lit(NO_SIGNAL))
    return last.select(*keys, "bar_date", status.alias("signal_status"))


def _zone(col: str, high: float, low: float) -> Column:
    c = F.col(col)
    return F.when(c.isNull(), None).when(c > high, "overbought").when(c < low, "oversold").otherwise("neutral")


def indicator_zones(ind: DataFrame) -> DataFrame:
    """Chart shading as labels; bounds are strict."""
    macd = F.col("macd")
    return ind.select(
        "ticker", "bar_date",
        _zone("rsi", 70, 30).alias("rsi_zone"),
        _zone("mfi", 80, 20).alias("mfi_zone"),
        _zone("williams_r", -20, -80).alias("wr_zone"),
        _zone("cci", 200, -200).alias("cci_zone"),
        F.when(macd > 0, "positive").when(macd < 0, "negative").when(macd == 0, "zero").alias("macd_zone"))


def restrict_to_shortlist(df: DataFrame, chosen: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Rows of the shortlisted series only (semi-join on the series keys)."""
    return df.join(chosen.select(*keys).distinct(), list(keys), "left_semi")


def order_series(df: DataFrame, keys: Sequence[str] = ("ticker",), limit: int | None = None) -> DataFrame:
    """Output ordering by series and date, with an optional preview limit."""
    out = df.orderBy(*keys, "bar_date")
    return out.limit(limit) if limit else out
