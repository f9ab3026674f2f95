"""Tier transitions, upserts, type 2 conversion and reconciliation cases."""

import datetime as dt
from tickwise.operators import reconcile as rc
from tickwise.operators import scd
from tickwise.operators.bars import upsert_bars
from tickwise.operators.portfolio import holdings_report


def test_fresh_null_keeps_stored_value(spark):
    schema = "ticker string, bar_date date, close double, high double, low double, open double, volume bigint"
    stored = spark.createDataFrame([("T.NS", dt.date(2024, 1, 2), 10.0, 11.0, 9.0, 10.0, 500)], schema)
    fresh = spark.createDataFrame([("T.NS", dt.date(2024, 1, 2), 12.0, 13.0, 9.5, 10.5, None),
                                   ("T.NS", dt.date(2024, 1, 3), 13.0, 13.0, 12.0, 12.0, 40)], schema)
    out = {r.bar_date: r for r in upsert_bars(stored, fresh, ["ticker", "bar_date"]).collect()}
    assert out[dt.date(2024, 1, 2)].close == 12.0 and out[dt.date(2024, 1, 2)].volume == 500
    assert out[dt.date(2024, 1, 3)].volume == 40
    again = upsert_bars(upsert_bars(stored, fresh, ["ticker", "bar_date"]), fresh, ["ticker", "bar_date"])
    assert sorted(again.collect()) == sorted(out.values())


RAW = "customer_id bigint, name string, address string, phone string, load_timestamp timestamp_ntz"
SILVER = RAW + ", start_date date, end_date date, is_current boolean"


def _loads(spark):
    # made-up customer rows for the test
    rows = [(1, "Ann", "1 Road", None, dt.datetime(2024, 1, 1, 9)),
            (1, "Ann", "2 Road", None, dt.datetime(2024, 1, 10, 9)),
            (1, "Ann", "3 Road", None, dt.datetime(2024, 1, 20, 9))]
    return spark.createDataFrame(rows, RAW)


def _silver(spark):
    # made-up current dimension row for the test
    return spark.createDataFrame([(1, "Ann", "3 Road", None, dt.datetime(2024, 1, 20, 9), dt.date(2024, 1, 20),
                                   None, True)], SILVER)


def test_scd_compat_rows(spark):
    rows, status = scd.scd2_compat(_loads(spark), _silver(spark))
    got = sorted((r.address, r.start_date, r.end_date, r.is_current) for r in rows.collect())
    assert got == [("1 Road", dt.date(2024, 1, 1), dt.date(2024, 1, 9), False),
                   ("2 Road", dt.date(2024, 1, 10), None, False),
                   ("3 Road", dt.date(2024, 1, 10), None, True)]
    assert status == "Dynamic SCD Type 2 Load Completed"


def test_scd_standard_rows_and_rerun(spark):
    out = scd.scd2_standard(_loads(spark), _silver(spark))
    got = sorted((r.address, r.start_date, r.end_date, r.is_current) for r in out.collect())
    assert got == [("1 Road", dt.date(2024, 1, 1), dt.date(2024, 1, 9), False),
                   ("2 Road", dt.date(2024, 1, 10), dt.date(2024, 1, 19), False),
                   ("3 Road", dt.date(2024, 1, 20), None, True)]
    again = scd.scd2_standard(_loads(spark), out)
    assert sorted(again.collect()) == sorted(out.collect())


def test_scd_standard_same_day_versions_never_end_before_start(spark):
    rows = [(2, "Bo", "A", None, dt.datetime(2024, 3, 1, 8)), (2, "Bo", "B", None, dt.datetime(2024, 3, 1, 9)),
            (2, "Bo", "B", None, dt.datetime(2024, 3, 1, 9))]
    out = scd.scd2_standard(spark.createDataFrame(rows, RAW), spark.createDataFrame([], SILVER)).collect()
    assert len(out) == 2 and sum(r.is_current for r in out) == 1
    assert all(r.end_date is None or r.end_date >= r.start_date for r in out)


def _pair(spark):
    table = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "v string")
    file = spark.createDataFrame([("c",), ("d",)], "v string")
    return table, file


def test_difference_modes(spark):
    t, f = _pair(spark)
    assert sorted(r.v for r in rc.table_minus_file(t, f, ["v"]).collect()) == ["a"]
    assert sorted(r.v for r in rc.table_minus_file(t, f, ["v"], mode="subtract").collect()) == ["a", "b"]
    assert sorted(r.v for r in rc.table_minus_file(t, f, ["v"], mode="except_all").collect()) == ["a", "b", "b"]
    found = {r.v: r.found_in for r in rc.reconcile(t, f, ["v"]).collect()}
    assert found == {"a": "table_only", "b": "table_only", "d": "file_only"}


def test_normalisation_of_both_sides(spark):
    table = spark.createDataFrame([(5, dt.date(2024, 1, 2), 636.0, None), (6, dt.date(2024, 1, 3), 1.5, "x y")],
                                  "id bigint, d date, p double, note string")
    # made-up delivered cells: padded with tabs and spaces, null tokens
    file = spark.createDataFrame([("\t5 ", "2024-01-02", "636.0", "NULL"), ("6", "2024-01-03", "1.5", " x y\n")],
                                 "id string, d string, p string, note string")
    assert rc.reconcile(table, file, ["id", "d", "p", "note"]).count() == 0


def test_holdings_labels(spark):
    pos = spark.createDataFrame([(1, "AAA", 10, 90.0, 1000.0), (1, "AAA", 5, 90.0, 0.0), (1, "ZZZ", 1, 1.0, 1.0)],
                                "account_id bigint, instrument string, quantity bigint, avg_cost double, "
                                "invested double")
    look = spark.createDataFrame([("AAA.NS", dt.date(2024, 1, 2), 110.0, 100.0, 100.0, 100.0, 100.0, 100.0, 0.0)],
                                 "ticker string, latest_date date, close_1 double, close_2 double, close_7 double, "
                                 "close_30 double, close_90 double, close_180 double, close_365 double")
    rows = sorted(holdings_report(pos, look).collect(), key=lambda r: -r.invested)
    assert len(rows) == 2
    assert rows[0].gain_pct == 10.0 and rows[0].invested_label == "1000.00(10.00%)" and rows[0].pct_2 == 10.0
    assert rows[0].pct_365 is None
    assert rows[1].gain_pct == 0.0 and rows[1].invested_label == "0.0(0.0%)"


def test_except_all_chunks_large_repeats(spark):
    rows = [("r",)] * 25_003 + [("s",)]
    table = spark.createDataFrame(rows, "v string")
    file = spark.createDataFrame([("r",), ("r",), ("r",)], "v string")
    got = rc.table_minus_file(table, file, ["v"], mode="except_all").groupBy("v").count().collect()
    assert {r.v: r["count"] for r in got} == {"r": 25_000, "s": 1}


def test_publish_scd2_commits_a_snapshot(spark, scratch):
    import os
    from tickwise.plans.upkeep import publish_scd2
    from tickwise.sources.files import read_current_snapshot
    path, status = publish_scd2(_loads(spark), _silver(spark), os.path.join(scratch, "dim"))
    assert status == "Dynamic SCD Type 2 Load Completed" and os.path.exists(os.path.join(path, "_SUCCESS"))
    assert read_current_snapshot(spark, os.path.join(scratch, "dim")).count() == 3


def test_reconcile_delivery_reads_declared_format(spark, scratch):
    import os
    from tickwise.plans.upkeep import reconcile_delivery
    table = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "id bigint, v string")
    path = os.path.join(scratch, "delivery.txt")
    with open(path, "w") as fh:  # made-up delivered file for the test
        fh.write("id;v\n1; x\n2;y\n3;NULL\n")
    out = reconcile_delivery(spark, table, path, {"delimiter": ";", "header": True})
    diffs = {(r.id, r.v): (r.table_count, r.file_count, r.found_in) for r in out["differences"].collect()}
    assert diffs == {("2", "y"): (2, 1, "both"), ("3", None): (0, 1, "file_only")}
    assert {r.found_in for r in out["counts"].collect()} == {"both", "file_only"}
    assert out["profile"].count() == 4
