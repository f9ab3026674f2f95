"""Operators on small made-up tables, against values worked out step by step."""

import datetime as dt

import pytest

from helpers import BAR_SCHEMA, wave_bars
from tickwise.operators.indicators import indicators
from tickwise.operators.reconcile import drill_down
from tickwise.operators.scd import history_versions
from tickwise.sources.files import save_table, write_csv


def averages(values, weight):
    """Exponential averages, the first value taken as it is."""
    out = [values[0]]
    for value in values[1:]:
        out.append(out[-1] + weight * (value - out[-1]))
    return out


def test_macd_and_rsi_follow_their_recurrences(spark):
    rows = wave_bars("X", 60)
    closes = [r[2] for r in rows]
    macd = [fast - slow for fast, slow in zip(averages(closes, 2 / 13), averages(closes, 2 / 27))]
    changes = [b - a for a, b in zip(closes, closes[1:])]
    gains, losses = (averages([max(sign * c, 0.0) for c in changes], 1 / 14) for sign in (1, -1))
    found = indicators(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("bar_date").collect()
    assert [r["macd"] for r in found] == pytest.approx(macd)
    assert [r["macd_signal"] for r in found] == pytest.approx(averages(macd, 2 / 10))
    assert [r["rsi"] for r in found[:14]] == [None] * 14
    assert [r["rsi"] for r in found[14:]] == pytest.approx([100 * g / (g + low) for g, low in zip(gains[13:], losses[13:])])
    assert [r["rsi_prev"] for r in found[15:]] == [r["rsi"] for r in found[14:-1]]


def test_drill_down_shows_both_sides_of_a_key(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None)], "trade_id long, note string")
    file = spark.createDataFrame([("1", "A "), ("2", "b"), ("3", "NULL")], "trade_id string, note string")
    keys = spark.createDataFrame([(" 1",), ("3",), ("3",), ("9",)], "key string")
    found = drill_down(table, file, ["trade_id", "note"], "trade_id", keys).collect()
    assert sorted(map(tuple, found), key=str) == [("file", "1", "A"), ("file", "3", None), ("table", "1", "a"), ("table", "1", "a"),
                                                  ("table", "3", None)]


def test_superseded_versions_end_before_the_next_one(spark):
    day = lambda n: dt.datetime(2024, 1, n, 9)
    raw = spark.createDataFrame([(1, "a", day(1)), (1, "b", day(5)), (1, "c", day(9)), (2, "x", day(2))],
                                "customer_id long, name string, load_timestamp timestamp")
    found = history_versions(raw)
    rows = sorted((r["name"], r["start_date"].day, r["end_date"] and r["end_date"].day) for r in found.collect())
    assert rows == [("a", 1, 4), ("b", 5, None)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert sum("Sort [" in line for line in plan.split("Initial Plan")[-1].splitlines()) == 1


def test_files_and_catalog_tables_give_their_rows_back(spark, scratch):
    rows = [(1, "a,b"), (2, 'say "x"'), (3, None)]
    frame = spark.createDataFrame(rows, "id int, note string")
    write_csv(frame, f"{scratch}/csv")
    write_csv(frame.where("id = 1"), f"{scratch}/csv", "append")
    found = spark.read.csv(f"{scratch}/csv", header=True, schema=frame.schema, escape="\\")
    assert sorted(map(tuple, found.collect())) == sorted([*rows, rows[0]])
    frame.write.option("path", f"{scratch}/table").saveAsTable("kept_rows")
    try:
        assert sorted(map(tuple, save_table(frame.where("id < 3"), "kept_rows", "append").collect())) == sorted([*rows, *rows[:2]])
    finally:
        spark.sql("DROP TABLE kept_rows")
