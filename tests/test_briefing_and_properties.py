"""Briefing text, screen flags, and brute-force properties of reconciliation and type 2 history."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tickwise.operators import reconcile as rc
from tickwise.operators import scd

CTX = ("ticker string, tier string, none_to_silver bigint, none_to_golden bigint, none_to_diamond bigint, "
       "silver_to_golden bigint, silver_to_diamond bigint, golden_to_diamond bigint, close double, rsi double, "
       "macd double, williams_r double, sma20 double, sma50 double, sma200 double, ad_line double, "
       "ad_line_prev double, _has_ind boolean, win_rate double, avg_win double, _has_result boolean")


def _ctx(spark, rows):
    return spark.createDataFrame(rows, CTX)


values = st.sampled_from(["a", "b", " a", "a\t", "NULL", "", None])
rows2 = st.lists(st.tuples(values, values), max_size=12)


def _norm_table(v):
    return None if v is None else v.strip(" \t\n\r\x0b\x0c")


def _norm_file(v):
    return None if v in ("NULL", "null", "") or v is None else v.strip(" \t\n\r\x0b\x0c")


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(table=rows2, file=rows2)
def test_difference_modes_match_brute_force(spark, table, file):
    t = Counter(tuple(_norm_table(v) for v in r) for r in table)
    f = Counter(tuple(_norm_file(v) for v in r) for r in file)
    tdf = spark.createDataFrame(table, "x string, y string")
    fdf = spark.createDataFrame(file, "x string, y string")
    got = Counter(tuple(r) for r in rc.table_minus_file(tdf, fdf, ["x", "y"], mode="except_all").collect())
    assert got == Counter({k: n - f[k] for k, n in t.items() if n > f[k]})
    once = {tuple(r) for r in rc.table_minus_file(tdf, fdf, ["x", "y"]).collect()}
    assert once == {k for k, n in t.items() if n == 1 and f[k] == 0}
    diff = {tuple(r[:2]): (r.table_count, r.file_count) for r in rc.reconcile(tdf, fdf, ["x", "y"]).collect()}
    assert diff == {k: (t[k], f[k]) for k in set(t) | set(f) if t[k] != f[k]}


loads = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["n1", "n2"]), st.integers(0, 40)), max_size=15)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=loads)
def test_standard_scd2_invariants(spark, rows):
    base = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame([(k, n, "addr", None, base + dt.timedelta(hours=6 * h)) for k, n, h in rows],
                                "customer_id bigint, name string, address string, phone string, "
                                "load_timestamp timestamp_ntz")
    silver = spark.createDataFrame([], "customer_id bigint, name string, address string, phone string, "
                                   "load_timestamp timestamp_ntz, start_date date, end_date date, is_current boolean")
    out = scd.scd2_standard(raw, silver)
    got = out.collect()
    assert len(got) == len({(k, n, h) for k, n, h in rows})
    current = Counter(r.customer_id for r in got if r.is_current)
    assert current == Counter({k: 1 for k, _, _ in rows})
    assert all(r.end_date is None or r.end_date >= r.start_date for r in got)
    again = scd.scd2_standard(raw, out)
    assert sorted(again.collect()) == sorted(got)
