"""Panel cleaning on hand-made panels with repeated keys, gaps, blanks and conflicting labels."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.operators.relational import delete_by_key, update_from_join
from tally.plans import panel

SCHEMA = "row_id long, country string, year int, status string, life_expectancy string"


def make(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_keep_first_of_repeated_key(spark):
    df = make(spark, [(4, "A", 2000, "", "1"), (2, "A", 2000, "x", "2"), (9, "A", 2000, "", "3"), (5, "B", 2000, "", "")])
    assert sorted(r.row_id for r in panel.deduplicate_country_years(df).collect()) == [2, 5]
    surplus = {r.row_id: (r.joined_key, r.row_num) for r in panel.country_year_surplus_rows(df).collect()}
    assert surplus == {4: ("A2000", 2), 9: ("A2000", 3)}
    dup = panel.country_year_duplicates(df).collect()
    assert [(r.country, r.year, r.joined_key, r.occurrences) for r in dup] == [("A", 2000, "A2000", 3)]


def test_fill_status_priority_and_blank_only_country(spark):
    df = make(
        spark,
        [
            (1, "A", 2000, "", "1"),
            (2, "A", 2001, "Developed", "1"),
            (3, "A", 2002, "Developing", "1"),
            (4, "B", 2000, "", "1"),
            (5, "C", 2000, "", "1"),
            (6, "C", 2001, "Developed", "1"),
            (7, "D", 2000, None, "1"),
            (8, "D", 2001, "Developing", "1"),
        ],
    )
    filled = {r.row_id: r.status for r in panel.fill_blank_status(df).collect()}
    assert filled == {1: "Developing", 2: "Developed", 3: "Developing", 4: "", 5: "Developed", 6: "Developed", 7: None, 8: "Developing"}
    twice = {r.row_id: r.status for r in panel.fill_blank_status(panel.fill_blank_status(df)).collect()}
    assert twice == filled


def test_interpolation_rounds_the_sum_then_halves(spark):
    df = make(
        spark,
        [
            (1, "A", 2000, "x", "70.1"),
            (2, "A", 2001, "x", ""),
            (3, "A", 2002, "x", "70.5"),
            (4, "B", 2000, "x", "70.1"),
            (5, "B", 2001, "x", ""),
            (6, "B", 2003, "x", "70.5"),
            (7, "C", 2000, "x", ""),
            (8, "C", 2001, "x", ""),
            (9, "C", 2002, "x", "60.0"),
        ],
    )
    got = {r.row_id: r.life_expectancy for r in panel.interpolate_life_expectancy(df).collect()}
    assert got == {1: 70.1, 2: 70.5, 3: 70.5, 4: 70.1, 5: None, 6: 70.5, 7: None, 8: None, 9: 60.0}
    preview = panel.interpolation_preview(df).collect()
    # C2001 has both neighbours but one is blank, so its mean is NULL
    assert sorted((r.country, r.year, r.avg_life_expectancy) for r in preview) == [("A", 2001, 70.3), ("C", 2001, None)]


def test_preview_multiplies_repeated_neighbours_and_rounds_half_even(spark):
    df = make(
        spark,
        [(1, "A", 2000, "x", "70.2"), (2, "A", 2000, "x", "70.4"), (3, "A", 2001, "x", ""), (4, "A", 2002, "x", "70.3")],
    )
    got = sorted(r.avg_life_expectancy for r in panel.interpolation_preview(df).collect())
    assert got == [70.2, 70.4]  # 70.25 -> 70.2 and 70.35 -> 70.4, half to even


def test_clean_panel_laws(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/life_expectancy.parquet")
    cleaned = panel.clean_panel(raw)
    assert cleaned.count() == raw.select("country", "year").distinct().count()
    known = raw.where(F.col("life_expectancy") != "").select("row_id", F.col("life_expectancy").cast("double").alias("v"))
    changed = cleaned.join(known, "row_id").where(F.col("life_expectancy") != F.col("v"))
    assert changed.count() == 0
    again = panel.deduplicate_country_years(panel.deduplicate_country_years(raw))
    assert again.count() == panel.deduplicate_country_years(raw).count()


def test_cleaning_report_counts(spark):
    df = make(spark, [(1, "A", 2000, "", ""), (2, "A", 2000, "x", "1"), (3, "A", 2000, "", "2"), (4, "B", 2001, "x", "")])
    r = panel.cleaning_report(df).collect()[0]
    assert (r.rows, r.repeated_keys, r.surplus_rows, r.blank_statuses, r.blank_values) == (4, 1, 2, 2, 2)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("AB"), st.integers(2000, 2003)), min_size=1, max_size=15))
def test_merge_is_order_independent_and_idempotent(spark, keys):
    rows = [(i, c, y, "", "1") for i, (c, y) in enumerate(keys)]
    df = make(spark, rows)
    a, b = df.where(F.col("row_id") % 2 == 0), df.where(F.col("row_id") % 2 == 1)
    merge = panel.lowest_row_per_key
    ab = merge(merge(a).unionByName(b))
    ba = merge(merge(b).unionByName(a))
    abb = merge(ab.unionByName(b))
    expected = sorted(r.row_id for r in panel.deduplicate_country_years(df).collect())
    for result in (ab, ba, abb):
        assert sorted(r.row_id for r in result.collect()) == expected


def test_delete_and_update_from_join(spark):
    df = make(spark, [(1, "A", 2000, "", "1"), (2, "A", 2001, "x", "1"), (3, None, 2000, "", "1")])
    doomed = spark.createDataFrame([(2,), (None,)], "row_id long")
    assert sorted(r.row_id for r in delete_by_key(df, "row_id", doomed).collect()) == [1, 3]
    source = spark.createDataFrame([("A", "Developing")], "country string, donor string")
    updated = update_from_join(df, source, ["country"], {"status": F.col("donor")}, F.col("status") == "")
    assert {r.row_id: r.status for r in updated.collect()} == {1: "Developing", 2: "x", 3: ""}
    assert updated.columns == df.columns


def test_interpolation_options(spark):
    df = make(
        spark,
        [
            (1, "A", 2000, "x", "70.1"),
            (2, "A", 2001, "x", ""),
            (3, "A", 2002, "x", "70.5"),
            (4, "B", 2000, "x", ""),
            (5, "B", 2001, "x", ""),
            (6, "B", 2002, "x", "61.0"),
        ],
    )
    preview = {r.row_id: r.life_expectancy for r in panel.interpolate_life_expectancy(df, formula="mean_one_decimal").collect()}
    assert preview[2] == 70.3
    zero = {r.row_id: r.life_expectancy for r in panel.interpolate_life_expectancy(df, blank_neighbour="zero").collect()}
    # B2001: neighbours '' (read as 0) and 61.0 -> round(61.0) / 2; B2000 has no previous year
    assert zero[5] == 30.5 and zero[4] is None and zero[2] == 70.5
    default = {r.row_id: r.life_expectancy for r in panel.interpolate_life_expectancy(df).collect()}
    assert default[5] is None
    with pytest.raises(ValueError):
        panel.interpolate_life_expectancy(df, formula="average")


def test_fill_keeps_row_count(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/life_expectancy.parquet")
    assert panel.fill_blank_status(raw).count() == raw.count()
    assert panel.fill_blank_status_by_update(raw).exceptAll(panel.fill_blank_status(raw)).count() == 0


def test_known_values_keep_all_digits(spark):
    rows = [(1, "A", 2000, "", "70.123456789"), (2, "A", 2001, "", ""), (3, "A", 2002, "", "n/a")]
    table = spark.createDataFrame(rows, "row_id long, country string, year int, status string, life_expectancy string")
    assert [r.life_expectancy for r in panel.interpolate_life_expectancy(table).orderBy("year").collect()] == [70.123456789, None, None]
    assert [r.reason for r in panel.unfilled_life_expectancy(table).collect()] == ["neighbour is not a number"]
    near = [(1, "A", 2000, "", "70.1500004"), (2, "A", 2001, "", ""), (3, "A", 2002, "", "70.35")]
    preview = panel.interpolation_preview(spark.createDataFrame(near, table.schema)).first()
    assert preview.avg_life_expectancy == 70.3
