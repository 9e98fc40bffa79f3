"""Checks of a delivery of extracts before the reports run.

For every table: how many rows leave a required column empty, how many rows repeat an identifying
value, and for the order lines, how many line ids carry copies that are not identical.  A non-zero
count names a rule to look at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.tables import REQUIRED, read_table


def _rows(table: str, rule: str, counts: DataFrame) -> DataFrame:
    """One output row per column of a one-row ``counts`` frame."""
    violations = counts.unpivot([], counts.columns, "column_name", "violations")
    return violations.selectExpr(f"'{table}' AS table_name", f"'{rule}' AS rule", "column_name", "violations")


def table_checks(name: str, df: DataFrame, required: list[str], key: str | None) -> DataFrame:
    """Missing required values and repeated identifiers of one table.

    Missing values are counted in place, without a shuffle; only the identifier column is grouped to
    find the repeated ones.
    """
    missing = df.selectExpr(*[f"count_if({c} IS NULL) AS {c}" for c in required])
    checks = _rows(name, "required value missing", missing)
    if key is None:
        return checks
    repeated = df.groupBy(key).count().selectExpr(f"coalesce(sum(count - 1), 0) AS {key}")
    return checks.union(_rows(name, "identifier repeated", repeated))


def differing_copies_check(lines: DataFrame) -> DataFrame:
    """Line ids whose copies are not identical rows (copies must be exact re-deliveries)."""
    variants = lines.distinct().groupBy("line_id").agg(F.count(F.lit(1)).alias("_v")).where(F.col("_v") > 1)
    return variants.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit("sales_order_line").alias("table_name"),
        F.lit("copies differ").alias("rule"),
        F.lit("line_id").alias("column_name"),
        "violations",
    )


def extract_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """All checks for the given tables (name to DataFrame), one row per table, rule and column."""
    parts = []
    for name, df in tables.items():
        required, key = REQUIRED[name]
        parts.append(table_checks(name, df, required, key))
        if name == "sales_order_line":
            parts.append(differing_copies_check(df))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def extract_checks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of every extract in ``data_dir``."""
    return extract_checks({name: read_table(spark, data_dir, name) for name in REQUIRED})
