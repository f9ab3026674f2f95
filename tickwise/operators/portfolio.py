"""Holdings report: look-back closes, latest broker snapshot, gains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.text import two_places

LOOKBACKS = (1, 2, 7, 30, 90, 180, 365)  # closes counted back from the latest; 1 is the latest
EXCHANGE_SUFFIX = ".NS"


def lookback_closes(bars: DataFrame, lookbacks: Sequence[int] = LOOKBACKS) -> DataFrame:
    """Per ticker the latest close and the n-th close back, for tickers with at
    least max(lookbacks) closes. ``row_number <= max`` is planned as a per-group
    limit, so no ticker sends more than that many rows to the final aggregate."""
    deepest = max(lookbacks)
    w = Window.partitionBy("ticker").orderBy(F.col("bar_date").desc())
    ranked = (bars.where(F.col("close").isNotNull())
              .withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= deepest))
    out = ranked.groupBy("ticker").agg(
        F.max(F.when(F.col("_n") == 1, F.col("bar_date"))).alias("latest_date"),
        F.max("_n").alias("_depth"),
        *[F.max(F.when(F.col("_n") == n, F.col("close"))).alias(f"close_{n}") for n in lookbacks])
    return out.where(F.col("_depth") >= deepest).drop("_depth")


def lookback_returns(lookbacks: DataFrame, horizons: Sequence[int] = LOOKBACKS[1:]) -> DataFrame:
    """Per horizon n, the return from the n-th close back to the latest close in
    percent (two places, NULL when the past close is 0) and its label
    ``past(pct%)`` with both numbers written to two places."""
    latest = F.col("close_1")
    cols = {}
    for n in horizons:
        past = F.col(f"close_{n}")
        pct = F.round(F.try_divide(latest - past, past) * 100, 2)
        cols[f"pct_{n}"] = pct
        cols[f"label_{n}"] = F.when(pct.isNotNull(), F.concat(two_places(past), F.lit("("), two_places(pct),
                                                             F.lit("%)")))
    return lookbacks.withColumns(cols)


def latest_snapshot(holdings: DataFrame, by: str = "account_id", name_col: str = "file_name") -> DataFrame:
    """Rows of each account's file whose name sorts last. The per-account
    maximum is a small aggregate joined back, so an account with very many
    rows is never gathered into one window partition."""
    last = holdings.groupBy(by).agg(F.max(name_col).alias("_last"))
    return (holdings.join(last, by)
            .where(F.col(name_col) == F.col("_last")).drop("_last")
            .select(*holdings.columns))


def holdings_report(positions: DataFrame, lookbacks: DataFrame) -> DataFrame:
    """Look-back returns of each position's symbol (instrument + ``.NS``) and the
    unrealised gain on the amount invested. Unpriced symbols are left out."""
    joined = positions.join(lookbacks.withColumnRenamed("ticker", "_symbol"),
                            F.concat(F.col("instrument"), F.lit(EXCHANGE_SUFFIX)) == F.col("_symbol"))
    latest = F.col("close_1")
    horizons = (2, 7, 30, 90, 180, 365)
    joined = lookback_returns(joined, horizons)
    pct = {f"pct_{n}": F.col(f"pct_{n}") for n in horizons}
    invested = F.col("invested")
    gain = F.when(invested > 0, F.round((latest * F.col("quantity") - invested) / invested * 100, 2)) \
        .otherwise(F.lit(0.0))
    label = F.when(invested > 0, F.concat(two_places(invested), F.lit("("), two_places(gain), F.lit("%)"))) \
        .otherwise(F.lit("0.0(0.0%)"))
    return joined.select("account_id", "instrument", "quantity", "avg_cost", "invested",
                         F.round(latest, 2).alias("today_close"), *[v.alias(k) for k, v in pct.items()],
                         gain.alias("gain_pct"), label.alias("invested_label"))
