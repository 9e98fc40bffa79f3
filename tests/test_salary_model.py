"""Salary estimates are complete and close on answers that the model never saw."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tally import jobs
from tally.plans import salary_model
from tally.sources.tables import SCHEMAS, read_table


def test_estimates_beat_the_median_on_held_out_answers(spark, sf001, scratch):
    got = jobs.salary_estimate(spark, sf001, f"{scratch}/model").toPandas()
    assert len(got) == read_table(spark, sf001, "salary_survey").count()
    assert got.estimated_salary.notna().all()
    middle = got[~got.held_out].salary.median()
    unseen = got[got.held_out].dropna()
    assert (unseen.estimated_salary - unseen.salary).abs().median() <= 0.6 * (unseen.salary - middle).abs().median()
    # the saved model estimates answers without a salary, of unknown titles and without any value
    later = spark.createDataFrame([{"row_id": 1, "job_title": "Lamplighter"}, {"row_id": 2}], SCHEMAS["salary_survey"])
    estimates = salary_model.estimate(later, PipelineModel.load(f"{scratch}/model"))
    assert estimates.where(F.col("estimated_salary") > 0).count() == 2
