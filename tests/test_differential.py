"""Jobs over the sf0.01 tables against the same computation in plain Python, pandas and numpy."""

import math

import numpy as np
import pandas as pd
import pytest

from tally import jobs
from tally.plans.survey import AGE_EDGES, AGE_LABELS, EDUCATION_MAPPING


@pytest.fixture(scope="module")
def survey_pdf(spark, sf001):
    return spark.read.parquet(f"{sf001}/salary_survey.parquet").toPandas()


def test_capitalized_words_match_python_split(spark, sf001):
    got = {r.review_id: r.capitalized_words for r in jobs.review_capitalized_words(spark, sf001).collect()}
    reviews = spark.read.parquet(f"{sf001}/product_review.parquet").select("review_id", "comments").collect()
    for r in reviews:
        expected = None if r.comments is None else sum(1 for w in r.comments.split() if w[0].isupper())
        assert got[r.review_id] == expected, r.review_id


def test_age_bins_match_pandas_cut(spark, sf001, survey_pdf):
    got = {r.row_id: r.age_group for r in jobs.age_bins(spark, sf001).collect()}
    cut = pd.cut(survey_pdf["age"], bins=AGE_EDGES, labels=AGE_LABELS, right=False)
    for row_id, label in zip(survey_pdf["row_id"], cut):
        assert got[row_id] == (None if pd.isna(label) else label)
    counts = {r.bin: r.n for r in jobs.age_bin_counts(spark, sf001).collect()}
    assert counts == {k: int(v) for k, v in cut.value_counts().items()}


def test_box_stats_match_numpy(spark, sf001, survey_pdf):
    pdf = survey_pdf.assign(education_level=survey_pdf["education_level"].replace(EDUCATION_MAPPING))
    pdf = pdf.dropna(subset=["education_level", "years_of_experience"])
    got = {r.education_level: r for r in jobs.experience_box_stats(spark, sf001).collect()}
    assert set(got) == set(pdf["education_level"])
    for level, group in pdf.groupby("education_level"):
        v = np.sort(group["years_of_experience"].to_numpy())
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        low = min(v[v >= q1 - 1.5 * (q3 - q1)].min(), q1)
        high = max(v[v <= q3 + 1.5 * (q3 - q1)].max(), q3)
        r = got[level]
        assert r.n == len(v)
        for a, b in ((r.q1, q1), (r.median, med), (r.q3, q3), (r.whisker_low, low), (r.whisker_high, high)):
            assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_trend_matches_numpy_polyfit(spark, sf001, survey_pdf):
    pairs = survey_pdf.dropna(subset=["years_of_experience", "salary"])
    slope, intercept = np.polyfit(pairs["years_of_experience"], pairs["salary"], 1)
    r = jobs.experience_salary_trend(spark, sf001).collect()[0]
    assert r.n == len(pairs)
    assert math.isclose(r.slope, slope, rel_tol=1e-9) and math.isclose(r.intercept, intercept, rel_tol=1e-9)


def test_standardized_counts_match_pandas(spark, sf001, survey_pdf):
    expected = survey_pdf["education_level"].replace(EDUCATION_MAPPING).value_counts()
    got = {r.value: r.n for r in jobs.education_counts_standardized(spark, sf001).collect()}
    assert got == {k: int(v) for k, v in expected.items()}


def test_segment_median_matches_pandas(spark, sf001, survey_pdf):
    seg = survey_pdf[(survey_pdf["job_title"] == "Data Analyst") & (survey_pdf["education_level"] == "Bachelor's")]
    got = jobs.segment_median(spark, sf001).collect()[0].median
    expected = seg["salary"].median()
    assert (got is None and pd.isna(expected)) or math.isclose(got, expected, rel_tol=1e-12)


def test_approx_box_stats_within_rank_tolerance(spark, sf001, survey_pdf):
    pdf = survey_pdf.assign(education_level=survey_pdf["education_level"].replace(EDUCATION_MAPPING))
    pdf = pdf.dropna(subset=["education_level", "years_of_experience"])
    got = {r.education_level: r for r in jobs.approx_box_stats(spark, sf001).collect()}
    for level, group in pdf.groupby("education_level"):
        v = np.sort(group["years_of_experience"].to_numpy())
        n = len(v)
        r = got[level]
        assert r.n == n
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            ranks = np.flatnonzero(v == q)
            assert len(ranks) > 0 and np.min(np.abs(ranks - p * (n - 1))) <= 0.01 * n
        iqr = r.q3 - r.q1
        assert r.whisker_low == min(v[v >= r.q1 - 1.5 * iqr].min(), r.q1)
        assert r.whisker_high == max(v[v <= r.q3 + 1.5 * iqr].max(), r.q3)
        assert r.whisker_low in v and r.whisker_high in v
