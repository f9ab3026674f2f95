"""Runs that start from what earlier ones saved, and readers that go by column names. All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from tickwise.sources.files import read_csv_inferred, read_csv_typed, read_latest_named_file, read_published_run


def same_rows(one, other):
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write(text)


def test_columns_are_found_by_their_names(spark, scratch):
    write(f"{scratch}/in", "a.csv", "instrument,quantity,price\nAAA,5,1.5\n")
    write(f"{scratch}/in", "b.csv", "quantity,instrument\n700,BBB\n")
    wanted = [("AAA", 5, 1.5), ("BBB", 700, None)]
    found = read_csv_inferred(spark, f"{scratch}/in").select("instrument", "quantity", "price")
    assert sorted(map(tuple, found.collect())) == wanted
    assert [f.dataType.simpleString() for f in found.schema] == ["string", "int", "double"]
    typed = read_csv_typed(spark, f"{scratch}/in", "instrument string, quantity bigint")
    assert sorted(map(tuple, typed.collect())) == [w[:2] for w in wanted]
    newest = read_latest_named_file(spark, f"{scratch}/in").collect()
    assert [r.asDict() for r in newest] == [{"quantity": "700", "instrument": "BBB"}]
    with pytest.raises(FileNotFoundError):
        read_latest_named_file(spark, f"{scratch}/in", "*.tsv")
