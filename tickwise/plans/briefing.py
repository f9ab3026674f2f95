"""The candidate briefing from stored histories.

The daily runs leave three JSON-record histories behind: tier history
(ticker, bar_date, tier), indicator history (the newest indicator rows) and
backtest results. The briefing reads them, numbers possibly written as text
and a missing file counting as empty, and builds the same rows the in-plan
job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import history as hist
from tickwise.sources.files import read_history_json

TIER_HISTORY_SCHEMA = "ticker string, bar_date date, tier string"
INDICATOR_HISTORY_SCHEMA = ("ticker string, bar_date date, close double, rsi double, macd double, "
                            "williams_r double, sma20 double, sma50 double, sma200 double, ad_line double, "
                            "ad_line_prev double")
RESULTS_SCHEMA = ("run_date date, metric_type string, ticker string, tier string, year int, signal string, "
                  "total_picks bigint, winning_picks bigint, losing_picks bigint, win_rate double, "
                  "loss_rate double, avg_win double, avg_loss double, avg_return double, total_triggers bigint, "
                  "winning_triggers bigint, win_pct double")


def context_from_histories(spark: SparkSession, tier_path: str, indicator_path: str, results_path: str,
                           run_date) -> DataFrame:
    tiers = read_history_json(spark, tier_path, TIER_HISTORY_SCHEMA)
    indicators = read_history_json(spark, indicator_path, INDICATOR_HISTORY_SCHEMA)
    results = read_history_json(spark, results_path, RESULTS_SCHEMA)
    newest = hist.latest_indicator_rows(indicators)
    return hist.candidate_context(hist.latest_date_candidates(tiers), hist.tier_transitions(tiers), newest,
                                  results, run_date)


def briefing_from_histories(spark: SparkSession, tier_path: str, indicator_path: str, results_path: str,
                            run_date, escape_html: bool = False) -> DataFrame:
    """Briefing rows (ticker, category, indicators, backtest) from the stored histories."""
    ctx = context_from_histories(spark, tier_path, indicator_path, results_path, run_date)
    return hist.candidate_briefing(ctx, escape_html)
