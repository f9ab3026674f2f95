"""Every job that has reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from oracle_compare import compare, duck_connection
from tickwise.plans import market, upkeep
from tickwise.plans.oracle import oracle_queries

SQL = oracle_queries()
# Jobs of the library itself; the streaming runs need landing files written first
# and are compared with their batch equivalent in their own tests.
NAMES = sorted(n for n in SQL if hasattr(market, n) or hasattr(upkeep, n))


def job(name):
    return getattr(market, name, None) or getattr(upkeep, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    got, want, diff = compare(job(name)(spark, tables), duck_connection(tables), SQL[name])
    assert got == want and not diff, diff
