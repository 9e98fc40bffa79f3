"""The jobs: product, sales, purchasing and staff reports, panel cleaning and survey statistics.

Each job exists twice: as a function of DataFrames (composable, testable on hand-made rows) and as a
runner ``name(spark, data_dir, ...)`` that reads the tables of a data folder and calls it.
"""
