"""Plan shape: shuffles, joins and pushdown."""

import os

import pytest

from tickwise.plans import market, upkeep


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_table_needs_one_shuffle(spark, data_root):
    p = plan(market.compute_indicators(spark, os.path.join(data_root, "sf0.001")))
    assert p.count("Exchange") == 1
    assert "FlatMapGroupsInPandas" in p


def test_scan_reads_only_needed_columns(spark, data_root):
    p = plan(market.bar_history_profile(spark, os.path.join(data_root, "sf0.001")))
    schema = p.split("ReadSchema: ")[1].split(">")[0]
    assert "bar_date" in schema and "close" not in schema and "volume" not in schema


def test_date_filter_reaches_the_scan(spark, data_root):
    p = plan(market.trailing_period_bars(spark, os.path.join(data_root, "sf0.001")))
    filters = [line.split("PushedFilters: [")[1].split("]")[0] for line in p.splitlines() if "PushedFilters: [" in line]
    assert any("GreaterThan(bar_date," in f and "LessThanOrEqual(bar_date," in f for f in filters)


def test_backtest_reuses_the_exchange_of_its_indicators(spark, data_root):
    p = plan(market.historical_picks(spark, os.path.join(data_root, "sf0.001")))
    assert p.count("Exchange") == 1 and "sma50" not in p and "ad_line" not in p


def test_basket_shortlist_plans_at_most_six_hash_exchanges(spark, data_root):
    p = plan(market.shortlist_by_basket(spark, os.path.join(data_root, "sf0.01")))
    assert p.count("Exchange hashpartitioning") <= 6


def test_refreshed_bars_are_sorted_once_for_their_indicators(spark, data_root):
    p = plan(market.shortlist_by_basket(spark, os.path.join(data_root, "sf0.01")))
    after_merge = p.split("FlatMapGroupsInPandas")[1].split("Exchange")[0]
    assert after_merge.count("Sort [") == 1 and "SortAggregate" in after_merge


@pytest.mark.parametrize("name", ["historical_picks", "signal_performance", "asof_bar_grid", "holdings_report",
                                  "refresh_bar_history", "reconcile_file_to_table", "scd2_load_standard",
                                  "candidate_briefing", "shortlist_by_basket"])
def test_no_cartesian_products(spark, data_root, name):
    fn = getattr(market, name, None) or getattr(upkeep, name)
    p = plan(fn(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
