"""Parsing, landed export files, JSON histories, snapshots and delimited files."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from tickwise.sources import deliveries, files


def _write_export(folder, ticker, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{ticker}.csv"), "w") as fh:
        fh.write("Price,Close,High,Low,Open,Volume\n")
        fh.write(",".join(["Ticker"] + [ticker] * 5) + "\n")
        fh.write("Date,,,,,\n")
        for line in lines:
            fh.write(line + "\n")


def test_history_json_round_trip_and_text_numbers(spark, scratch):
    schema = "ticker string, bar_date date, rsi double, condition_count int"
    df = spark.createDataFrame([("A.NS", dt.date(2024, 1, 2), 55.5, 2), ("B.NS", dt.date(2024, 1, 3), None, 0)],
                               schema)
    path = os.path.join(scratch, "hist")
    files.write_history_json(df, path)
    assert sorted(files.read_history_json(spark, path, schema).collect()) == sorted(df.collect())
    texts = os.path.join(scratch, "text.json")
    with open(texts, "w") as fh:
        json.dump([{"ticker": "C.NS", "bar_date": "2024-01-04", "rsi": "61.25", "condition_count": "3"}], fh)
    row = files.read_history_json(spark, texts, schema).first()
    assert row.rsi == 61.25 and row.condition_count == 3
    assert files.read_history_json(spark, os.path.join(scratch, "missing"), schema).count() == 0


def test_snapshots_never_overwrite(spark, scratch):
    root = os.path.join(scratch, "table")
    assert files.read_current_snapshot(spark, root) is None
    first = files.write_snapshot(spark.range(3), root)
    second = files.write_snapshot(spark.range(5), root)
    assert first != second and os.path.exists(first)
    assert files.read_current_snapshot(spark, root).count() == 5


def test_delimited_file_with_options(spark, scratch):
    path = os.path.join(scratch, "extract.psv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id|note|price\n1|\"a|b\"|NULL\n2||3.5\n\n3|null|x\n")
    df = deliveries.read_with_format(spark, path, ["id", "note", "price"], {"delimiter": "|", "header": True})
    assert sorted(tuple(r) for r in df.collect()) == [("1", "a|b", None), ("2", None, "3.5"), ("3", None, "x")]


def test_partitioned_publish_replaces_only_its_run(spark, scratch):
    path = os.path.join(scratch, "published")
    day1 = spark.createDataFrame([(dt.date(2024, 1, 1), "Silver_Pick", "A")], "run_date date, tier_dir string, t string")
    day2 = spark.createDataFrame([(dt.date(2024, 1, 2), "Golden_Pick", "B")], "run_date date, tier_dir string, t string")
    files.write_partitioned(day1, path, ["run_date", "tier_dir"])
    files.write_partitioned(day2, path, ["run_date", "tier_dir"])
    files.write_partitioned(day2, path, ["run_date", "tier_dir"])
    assert sorted(r.t for r in spark.read.parquet(path).collect()) == ["A", "B"]
