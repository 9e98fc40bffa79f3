"""The resampled band: repeatable, close to theory where theory holds, wider where salaries scatter."""

import numpy as np
import pytest

from tally.plans import trend_bootstrap
from tally.plans.survey import experience_salary_trend_band
from tally.plans.trend_bootstrap import salary_trend_bootstrap_band

PAIR = "years_of_experience double, salary double"


def band(df, **parameters):
    return np.array([tuple(r) for r in salary_trend_bootstrap_band(df, **parameters).collect()], dtype=float)


def survey(spark, x, y):
    return spark.createDataFrame(list(zip(x.tolist(), y.tolist())), PAIR)


@pytest.fixture()
def small_buckets(monkeypatch):
    monkeypatch.setattr(trend_bootstrap, "VALUES_PER_BUCKET", 300)
    monkeypatch.setattr(trend_bootstrap, "CELLS_AT_ONCE", 50_000)


def test_even_scatter_gives_the_band_of_the_formula(spark, small_buckets):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 30, 2000).astype(float)
    df = survey(spark, x, 30_000 + 2_000 * x + rng.normal(0, 9_000, 2000))
    found = band(df)
    formula = np.array([tuple(r) for r in experience_salary_trend_band(df).collect()], dtype=float)
    assert np.allclose(found[:, :2], formula[:, :2])
    width, expected = found[:, 3] - found[:, 2], formula[:, 3] - formula[:, 2]
    assert np.all(np.abs(width / expected - 1) < 0.15)


def test_band_agrees_with_resampling_every_answer(spark, small_buckets):
    rng = np.random.default_rng(2)
    x = np.round(rng.exponential(5, 700), 1)
    y = 1_000 * x + rng.normal(0, 1, 700) * x**2 * 100  # scatters more with experience
    found = band(survey(spark, x, y))
    lines = []
    for _ in range(4000):
        drawn = rng.integers(0, 700, 700)
        slope, intercept = np.polyfit(x[drawn], y[drawn], 1)
        lines.append(intercept + slope * found[:, 0])
    below, above = np.mean(lines < found[:, 2], axis=0), np.mean(lines > found[:, 3], axis=0)
    assert 0.01 < below.min() and below.max() < 0.05
    assert 0.01 < above.min() and above.max() < 0.05


def test_order_and_partitions_change_nothing(spark, small_buckets):
    rng = np.random.default_rng(3)
    x, y = rng.integers(0, 9, 900).astype(float), rng.normal(0, 1, 900)
    shuffled = rng.permutation(900)
    once = band(survey(spark, x, y).coalesce(1), resamples=50)
    again = band(survey(spark, x[shuffled], y[shuffled]).repartition(13), resamples=50)
    assert np.array_equal(once, again)


def test_resamples_draw_as_many_answers_as_there_are():
    upto = np.array([0, 5, 5, 1000, 1007])
    drawn = [trend_bootstrap._share_of_draws(upto, b, 40) for b in (0, 2, 3)]
    assert (sum(drawn) == 1007).all()


def test_missing_values_and_lines_that_cannot_be_fitted(spark):
    nan = float("nan")
    two = [(1.0, 5.0), (2.0, 7.0), (None, 3.0), (3.0, None), (nan, 1.0)]
    for rows, ends in (([], (None, None)), (two, (1.0, 2.0)), ([(4.0, 1.0)] * 5, (4.0, 4.0))):
        found = salary_trend_bootstrap_band(spark.createDataFrame(rows, PAIR), points=3).collect()
        assert len(found) == 3 and (found[0].x, found[-1].x) == ends
        assert all(r.fit is None and r.low is None and r.high is None for r in found)
    # of three answers a resample may draw one x only; such a resample has no line and is left out
    three = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (2.0, 3.0)], PAIR)
    assert np.allclose(band(three, points=2), [[1, 1, 1, 1], [2, 3, 3, 3]])
