"""Files with reordered columns, other layouts and awkward names lose nothing. All contents are made up."""

import csv
import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from tickwise.operators.reconcile import reconcile
from tickwise.sources import deliveries, files


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_json_lines_and_indented_arrays_are_read_in_full(spark, scratch):
    rows = [{"ticker": f"T{i}", "rsi": i} for i in range(3)]
    write(scratch, "a.json", json.dumps(rows, indent=2))
    write(scratch, "b.json", "\n".join(json.dumps({"ticker": f"L{i}", "rsi": str(i)}) for i in range(3)))
    write(scratch, "c.json", json.dumps([{"ticker": "C", "rsi": None}]))
    found = files.read_history_json(spark, scratch, "ticker string, rsi double")
    assert sorted(map(tuple, found.collect())) == sorted(
        [("C", None)] + [(f"{k}{i}", float(i)) for k in "TL" for i in range(3)])


def test_csv_files_of_one_folder_may_order_columns_differently(spark, scratch):
    write(scratch, "a b.csv", "ticker,close,high\nA,1.0,2.0\n")
    write(scratch, "b+%.csv", "high,ticker,close\n4.0,B,3.0\n")
    found = files.read_csv_typed(spark, scratch, "ticker string, close double, high double")
    assert sorted(map(tuple, found.collect())) == [("A", 1.0, 2.0), ("B", 3.0, 4.0)]


def test_delivered_file_by_header_with_skipped_lines(spark, scratch):
    write(scratch, "x.csv", 'top, "line"\nsecond\nnote,id\n"a, ""b""\n\\c",1\n,\n NULL ,2\n')
    write(scratch, "y.csv", "top\nsecond\nid,note\n3,null\n")
    found = deliveries.read_with_format(spark, scratch, ["id", "note"], {"skip_lines": 2})
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("1", 'a, "b"\n\\c'), (None, None), ("2", " NULL "), ("3", None)], key=str)
    with pytest.raises(Exception, match="not expected"):
        deliveries.read_with_format(spark, scratch, ["id"], {"skip_lines": 2}).collect()
    with pytest.raises(ValueError, match="unknown format options"):
        deliveries.read_with_format(spark, scratch, ["id"], {"skip": 2})


def test_doubles_match_their_plain_text(spark):
    prices = [12345678.5, 10000000.0, 0.0005, 1.5, 1e-7, -2.5e8]
    texts = ["12345678.5", "10000000.0", "0.0005", "1.5", "0.0000001", "-250000000.0"]
    table = spark.createDataFrame([(p,) for p in prices], "price double")
    file = spark.createDataFrame([(t,) for t in texts], "price string")
    assert reconcile(table, file, ["price"]).count() == 0


def test_rerun_replaces_the_whole_day(spark, scratch):
    schema = "tier_dir string, ticker string"
    both = spark.createDataFrame([("Golden_Pick", "A"), ("Silver_Pick", "B")], schema)
    day, other = dt.date(2024, 1, 2), dt.date(2024, 1, 1)
    for date, rows in ((other, both), (day, both), (day, both.where("ticker = 'A'"))):
        files.publish_run(rows.withColumn("run_date", F.lit(date)), scratch, date)
    assert {r["ticker"] for r in files.read_published_run(spark, scratch, day).collect()} == {"A"}
    assert files.read_published_run(spark, scratch, other).count() == 2


def test_quoted_line_breaks_across_pieces_of_a_file(spark, scratch):
    """Made-up records with line breaks, doubled and stray quotes, read in pieces of 64 bytes and as a whole."""
    rng = random.Random(3)
    cell = lambda: "".join(rng.choices(["a", "b", ",", '"', "\n", " ", "long words ", "\r\n", "é"], k=rng.choice([0, 1, 3, 30])))
    wanted = []
    for number in range(3):
        rows = [[str(i), cell(), cell()] for i in range(60)]
        wanted += rows
        with open(f"{scratch}/{number}.csv", "w", encoding="utf-8", newline="") as file:
            file.write("made for the test\nid,note,more\n" if number else "made for the test\nmore,note,id\n")
            csv.writer(file, lineterminator="\n").writerows(rows if number else [row[::-1] for row in rows])
            file.write('x"y,5" pipe,"closed"z\n')
            wanted.append(["x\"y", '5" pipe', "closedz"] if number else ["closedz", '5" pipe', "x\"y"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("64", before):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found = deliveries.read_with_format(spark, scratch, ["id", "note", "more"], {"skip_lines": 1}, null_tokens=())
            assert sorted(map(list, found.collect())) == sorted(wanted)
            assert size != "64" or found.rdd.getNumPartitions() > 20
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
