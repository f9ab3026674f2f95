"""The briefing read back from JSON histories equals the in-plan briefing."""

import os

from pyspark.sql import functions as F
from tickwise.plans import market
from tickwise.plans.briefing import INDICATOR_HISTORY_SCHEMA, briefing_from_histories
from tickwise.sources.files import write_history_json


def test_briefing_round_trip_through_histories(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    run = spark.read.parquet(os.path.join(tables, "bar_history.parquet")).agg(F.max("bar_date")).first()[0]
    tiers = market.backfill_tier_history(spark, tables).select("ticker", "bar_date", "tier")
    ind = market.indicator_table(spark, tables, with_peaks=True)
    cols = [f.split()[0] for f in INDICATOR_HISTORY_SCHEMA.split(", ")]
    results = market.results_for(ind, run)
    paths = {name: os.path.join(scratch, name) for name in ("tiers", "indicators", "results")}
    write_history_json(tiers, paths["tiers"])
    write_history_json(ind.select(*cols), paths["indicators"])
    write_history_json(results, paths["results"])
    got = briefing_from_histories(spark, paths["tiers"], paths["indicators"], paths["results"], run)
    want = market.candidate_briefing(spark, tables, run)
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() > 0


def test_missing_histories_give_an_empty_briefing(spark, scratch):
    got = briefing_from_histories(spark, os.path.join(scratch, "a"), os.path.join(scratch, "b"),
                                  os.path.join(scratch, "c"), "2024-01-02")
    assert got.count() == 0 and got.columns == ["ticker", "category", "indicators", "backtest"]
