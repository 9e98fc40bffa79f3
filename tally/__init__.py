"""tally: business reporting, panel cleaning and survey statistics as Spark DataFrame jobs.

Every public function takes DataFrames (or a SparkSession and a data folder) and returns a
DataFrame, lazy except where a job persists its result (it then returns the written files read
back) or checkpoints an intermediate; no data is collected to the Spark driver.  The sub-packages
are:

* ``sources``    table schemas, Parquet and CSV readers, snapshot writers
* ``functions``  column expressions over arrays, text and numbers
* ``operators``  reusable relational patterns (null-aware anti join, group maxima, ordered numbering,
                 exact and approximate quantiles, delete by key, update from a join)
* ``plans``      the report, cleaning and statistics jobs built from them
* ``streaming``  incremental versions of the sales totals
* ``jobs``       every job as ``name(spark, data_dir)``; ``batch`` runs the report batches;
                 ``python -m tally`` lists and runs them
"""

__version__ = "0.1.0"
