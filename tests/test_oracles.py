"""Every query with expected-result SQL gives the same rows as DuckDB on the same tables."""

import datetime as dt
import os

import pytest

from tally import jobs
from tally.plans import (
    extracts_sql,
    orders_sql,
    panel_sql,
    production_sql,
    products_sql,
    purchasing_sql,
    sales_sql,
    staff_sql,
    survey_sql,
)
from tests.oracle_compare import differences, duckdb_connection

SQL_MODULES = [extracts_sql, orders_sql, products_sql, purchasing_sql, sales_sql, staff_sql, production_sql, panel_sql, survey_sql]

# The SQL of reports that look back from a day names this one.
AS_OF = {"as_of": dt.date(2014, 7, 1)}
PARAMETERS = {"expensive_products_unsold_last_year": AS_OF, "reorder_plan": AS_OF}

CASES = sorted(
    (name.lower(), getattr(module, name))
    for module in SQL_MODULES
    for name in dir(module)
    if name.isupper() and not name.startswith("_") and isinstance(getattr(module, name), str)
)


def test_every_sql_names_a_job():
    assert len(CASES) >= 70
    for name, _ in CASES:
        assert hasattr(jobs, name), name


@pytest.fixture(scope="module")
def connections():
    root = os.environ["TEST_DATA_DIR"]
    return {sf: duckdb_connection(f"{root}/{sf}") for sf in ("sf0.01", "odd")}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_root, connections, sf, name, sql):
    df = getattr(jobs, name)(spark, f"{data_root}/{sf}", **PARAMETERS.get(name, {}))
    assert differences(df, connections[sf], sql) is None


def test_expected_sql_is_not_trivially_empty(connections):
    """Most reports return rows at sf0.01, so the comparison above is not vacuous."""
    con = connections["sf0.01"]
    empty = [name for name, sql in CASES if not con.sql(sql).fetchall()]
    assert len(empty) <= 3, empty
