"""Universe filters, source priority, and typed reads."""

import datetime as dt
import os

from helpers import bars_df, wave_bars
from tickwise.operators.bars import filter_universe, union_dedup
from tickwise.operators.screening import order_series
from tickwise.sources.files import read_csv_typed
from tickwise.sources.tables import read_table_like


def test_union_dedup_first_source_wins(spark):
    a = bars_df(spark, [("A.NS", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1)])
    b = bars_df(spark, [("A.NS", dt.date(2024, 1, 2), 2.0, 2.0, 2.0, 2.0, 2), ("A.NS", dt.date(2024, 1, 3), 3.0, 3.0,
                                                                             3.0, 3.0, 3)])
    got = {r.bar_date: r.close for r in union_dedup([a, b]).collect()}
    assert got == {dt.date(2024, 1, 2): 1.0, dt.date(2024, 1, 3): 3.0}


def test_filter_universe_and_order(spark):
    bars = bars_df(spark, wave_bars("A.NS", 3) + wave_bars("B.NS", 3))
    kept = order_series(filter_universe(bars, spark.createDataFrame([("B.NS",), ("B.NS",)], "ticker string")))
    assert [r.ticker for r in kept.collect()] == ["B.NS"] * 3


def test_typed_csv_by_header_name_and_missing_file(spark, scratch):
    path = os.path.join(scratch, "hist.csv")
    with open(path, "w") as fh:  # columns in another writer's order
        fh.write("Volume,Ticker,Date,Close,High,Low,Open\n100.0,A.NS,2024-01-02,1.5,2,1,1.2\nx,A.NS,bad,nan,2,1,1\n")
    schema = "Ticker string, Date date, Close double, High double, Low double, Open double, Volume bigint"
    rows = read_csv_typed(spark, path, schema).collect()
    assert rows[0].Volume == 100 and rows[0].Date == dt.date(2024, 1, 2)
    assert rows[1].Volume is None and rows[1].Date is None
    assert read_csv_typed(spark, os.path.join(scratch, "none.csv"), schema, missing_ok=True).count() == 0


def test_read_table_like_prunes(spark, data_root):
    df = read_table_like(spark, os.path.join(data_root, "sf0.001", "bar_history.parquet"), ["ticker", "bar_date"])
    assert df.columns == ["ticker", "bar_date"]


def test_profile_history_total_and_groups(spark):
    from tickwise.operators.bars import profile_history
    df = spark.createDataFrame([("f1", "A", dt.date(2024, 1, 1)), ("f1", "A", dt.date(2024, 1, 1)),
                                ("f2", "B", dt.date(2024, 1, 5))], "source_file string, ticker string, bar_date date")
    got = {r.source_file: (r.rows, r.tickers, r.first_date, r.last_date)
           for r in profile_history(df, ["source_file"]).collect()}
    assert got[None] == (3, 2, dt.date(2024, 1, 1), dt.date(2024, 1, 5)) and got["f1"][:2] == (2, 1)
    assert profile_history(df).first().rows == 3


def test_lookback_return_labels(spark):
    from tickwise.operators.portfolio import lookback_returns
    df = spark.createDataFrame([(110.0, 100.0, 0.0)], "close_1 double, close_2 double, close_7 double")
    r = lookback_returns(df, (2, 7)).first()
    assert r.pct_2 == 10.0 and r.label_2 == "100.00(10.00%)"
    assert r.pct_7 is None and r.label_7 is None
