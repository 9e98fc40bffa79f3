"""The flat tables hold every list entry and every row of the extracts."""

from tally import batch
from tally.plans.flat_tables import list_entries, names_by_id
from tally.plans.flat_tables_sql import REPORTING_TABLES_LOAD
from tests.oracle_compare import differences, duckdb_connection


def test_row_counts_match_on_first_run_and_rerun(spark, data_root, scratch):
    for sf in ("sf0.001", "odd"):
        con = duckdb_connection(f"{data_root}/{sf}")
        for _ in range(2):
            counts = batch.reporting_tables_load(spark, f"{data_root}/{sf}", f"{scratch}/{sf}")
            assert differences(counts, con, REPORTING_TABLES_LOAD) is None
    department = spark.read.parquet(f"{scratch}/odd/department")
    assert department.columns == ["department_id", "department_name", "group_name"]


def test_entries_and_names(spark):
    owners = spark.createDataFrame(
        [(1, [(5,), (5,), None]), (2, []), (3, None)], "owner long, entries array<struct<n:long>>"
    )
    assert [tuple(r) for r in list_entries(owners, "owner", "entries").collect()] == [(1, 5), (1, 5)]
    spelled = spark.createDataFrame([(1, "Bikes"), (1, "bikes"), (None, "x"), (2, None)], "id long, name string")
    assert {r.id: (r.name or "").lower() for r in names_by_id(spelled, "id", "name").collect()} == {1: "bikes", 2: ""}
