"""Survey statistics on hand-made answers, checked against pandas and numpy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tally.plans import survey

SCHEMA = "row_id long, age double, gender string, education_level string, job_title string, years_of_experience double, salary double"


def test_age_bins_edges(spark):
    ages = [17.0, 18.0, 24.0, 54.0, 99.0, 99.5, 100.0, None]
    df = spark.createDataFrame(list(enumerate(ages)), "row_id long, age double")
    got = [r.age_group for r in survey.age_bins(df).orderBy("row_id").collect()]
    assert got == [None, "18-24", "25-34", "55+", "55+", "55+", None, None]
    counts = [(r.position, r.bin, r.n) for r in survey.age_bin_counts(df).collect()]
    assert counts == [(0, "18-24", 1), (1, "25-34", 1), (2, "35-44", 0), (3, "45-54", 0), (4, "55+", 3)]


def test_box_stats_and_outliers(spark):
    df = spark.createDataFrame([(i, "g", float(v)) for i, v in enumerate([1, 2, 3, 4, 100])] + [(9, None, 5.0)], "row_id long, grp string, v double")
    box = survey.box_stats(df, "grp", "v").collect()
    assert len(box) == 1
    b = box[0]
    assert (b.n, b.q1, b.median, b.q3, b.whisker_low, b.whisker_high) == (5, 2.0, 3.0, 4.0, 1.0, 4.0)
    out = survey.box_outliers(df, "grp", "v").collect()
    assert [(r.row_id, r.v) for r in out] == [(4, 100.0)]


def test_box_whiskers_never_inside_box(spark):
    # two values: q1 = 3.25, q3 = 7.75; whiskers are the data extremes, outside the box
    df = spark.createDataFrame([(0, "g", 1.0), (1, "g", 10.0)], "row_id long, grp string, v double")
    b = survey.box_stats(df, "grp", "v").collect()[0]
    assert (b.q1, b.q3, b.whisker_low, b.whisker_high) == (3.25, 7.75, 1.0, 10.0)


def test_linear_trend(spark):
    df = spark.createDataFrame([(1.0, 10.0), (2.0, 20.0), (3.0, 20.0), (None, 5.0)], "years_of_experience double, salary double")
    r = survey.experience_salary_trend(df).collect()[0]
    assert r.n == 3 and math.isclose(r.slope, 5.0) and math.isclose(r.intercept, 20 / 3)
    flat = spark.createDataFrame([(2.0, 10.0), (2.0, 30.0)], "years_of_experience double, salary double")
    r = survey.experience_salary_trend(flat).collect()[0]
    assert r.n == 2 and r.slope is None and r.intercept is None


def test_trend_band_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 30, 200)
    y = 30000 + 2000 * x + rng.normal(0, 5000, 200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "years_of_experience double, salary double")
    rows = survey.experience_salary_trend_band(df).orderBy("x").collect()
    assert len(rows) == 100
    n, mx = len(x), x.mean()
    sxx, sxy, syy = ((x - mx) ** 2).sum(), ((x - mx) * (y - y.mean())).sum(), ((y - y.mean()) ** 2).sum()
    slope = sxy / sxx
    icpt = y.mean() - slope * mx
    s = math.sqrt((syy - sxy**2 / sxx) / (n - 2))
    grid = np.linspace(x.min(), x.max(), 100)
    for r, g in zip(rows, grid):
        fit = icpt + slope * g
        half = 1.959963984540054 * s * math.sqrt(1 / n + (g - mx) ** 2 / sxx)
        assert math.isclose(r.x, g, rel_tol=1e-9)
        assert math.isclose(r.fit, fit, rel_tol=1e-9)
        assert math.isclose(r.high - r.low, 2 * half, rel_tol=1e-6)


def test_summary_stats_match_pandas(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/salary_survey.parquet")
    got = survey.salary_summary_stats(raw).collect()[0]
    s = raw.select("salary").toPandas()["salary"]
    assert math.isclose(got.mean, s.mean(), rel_tol=1e-12)
    assert math.isclose(got.median, s.median(), rel_tol=1e-12)
    assert math.isclose(got.stddev, s.std(), rel_tol=1e-9)
    assert abs(got.mean_rounded - round(s.mean(), 2)) <= 0.01


def test_standardize_is_idempotent_and_counts_sum(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/salary_survey.parquet")
    once = survey.standardize_education(raw)
    twice = survey.standardize_education(once)
    assert once.exceptAll(twice).count() == 0 and once.count() == raw.count()
    total = sum(r.n for r in survey.education_counts_standardized(raw).collect())
    assert total == raw.where(F.col("education_level").isNotNull()).count()
    values = {r.value for r in survey.education_counts_standardized(raw).collect()}
    assert not values & {"Bachelor's", "Master's", "phD", "Master's Degree"}


def test_profiles_match_pandas(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/salary_survey.parquet")
    pdf = raw.toPandas()
    prof = {r.column_name: r for r in survey.profile_columns(raw).collect()}
    assert [prof[c].position for c in pdf.columns] == list(range(len(pdf.columns)))
    for c in pdf.columns:
        assert prof[c].non_null == pdf[c].notna().sum() and prof[c].row_count == len(pdf)
    distinct = {r.column_name: r.n_distinct for r in survey.profile_distinct_counts(raw).collect()}
    approx = {r.column_name: r.n_distinct for r in survey.approx_profile_distinct_counts(raw).collect()}
    for c in pdf.columns:
        assert distinct[c] == pdf[c].nunique()
        exact = distinct[c]
        assert abs(approx[c] - exact) <= 0.05 * exact
        if exact < 100:
            assert approx[c] == exact


def test_value_counts_order(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("c",), ("b",), ("a",)], "v string")
    got = [(r.value, r.n) for r in survey.value_counts(df, "v").collect()]
    assert got[0] == ("b", 3) and got[1] == ("a", 2) and got[2] == ("c", 1) and len(got) == 3


def test_density_counts_complete_pairs(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/salary_survey.parquet")
    total = sum(r.n for r in survey.experience_salary_density(raw).collect())
    assert total == raw.where(F.col("years_of_experience").isNotNull() & F.col("salary").isNotNull()).count()
    pdf = raw.toPandas().dropna(subset=["years_of_experience", "salary"])
    cells = pd.DataFrame({"x": np.floor(pdf.years_of_experience), "y": np.floor(pdf.salary / 10000)}).value_counts()
    got = {(r.x_cell, r.y_cell): r.n for r in survey.experience_salary_density(raw).collect()}
    assert got == {(int(x), int(y)): int(n) for (x, y), n in cells.items()}


def test_distinct_counts_in_batches_equal_one_batch(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/salary_survey.parquet")
    whole = {r.column_name: r.n_distinct for r in survey.profile_distinct_counts(raw).collect()}
    batched = {r.column_name: r.n_distinct for r in survey.profile_distinct_counts(raw, batch_size=3).collect()}
    assert whole == batched and len(whole) == len(raw.columns)


def test_exact_line_has_a_band_without_width(spark):
    line = spark.createDataFrame([(x / 10, 0.3 * x / 10 + 0.1) for x in range(1, 12)], "years_of_experience double, salary double")
    assert all(r.low == pytest.approx(r.fit) == r.high for r in survey.experience_salary_trend_band(line).collect())


def test_sketch_counts_the_empty_string(spark):
    table = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "t string")
    assert survey.approx_profile_distinct_counts(table).first().n_distinct == 3
