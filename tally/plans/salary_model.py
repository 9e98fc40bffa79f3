"""A model of salaries from the other columns of the survey.

It is a random forest on the logarithm of the salary, so a few answers that are off by a factor of
hundreds hardly move it.  Missing numbers are a value of their own and texts are hashed, so every
answer gets an estimate, unseen job titles included.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBERS = ["years_of_experience", "age"]
TEXTS = ["education_level", "job_title", "gender"]


def fit(answers: DataFrame, trees: int = 20, depth: int = 8) -> PipelineModel:
    """Learn from the answers that have a salary above 0; there must be at least one."""
    known = answers.where((F.col("salary") > 0) & (F.col("salary") < float("inf"))).withColumn(
        "_log_salary", F.log("salary")
    )
    numbers = ", ".join(f"coalesce(nanvl({c}, -1), -1) AS _{c}" for c in NUMBERS)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {numbers} FROM __THIS__"),
        FeatureHasher(inputCols=TEXTS, outputCol="_texts", numFeatures=64),
        VectorAssembler(inputCols=[*[f"_{c}" for c in NUMBERS], "_texts"], outputCol="_features"),
        RandomForestRegressor(
            featuresCol="_features", labelCol="_log_salary", predictionCol="_estimate",
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", minInstancesPerNode=5, seed=1,
        ),
    ]).fit(known)


def estimate(answers: DataFrame, model: PipelineModel) -> DataFrame:
    """``answers`` with ``estimated_salary``, which is never NULL and never looks at ``salary``."""
    return model.transform(answers).select(*answers.columns, F.exp("_estimate").alias("estimated_salary"))
