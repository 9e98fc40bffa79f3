"""Exploratory statistics of the salary survey, each chart re-aimed as the table behind it.

Exact statistics (medians, quartiles, distinct counts) never gather a group into one task: the
quantiles come from ``tally.operators.ordered``.  Approximate variants use mergeable sketches for
inputs where exactness is not worth a sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.numbers import range_label
from tally.operators.ordered import approx_quantiles, beyond_whiskers, box_whiskers, exact_quantiles
from tally.operators.relational import join_group_values

# Spellings of the same degree in the survey, mapped (whole value, case-sensitive) to one label.
EDUCATION_MAPPING = {
    "Bachelor's": "Bachelor's degree",
    "Bachelor's Degree": "Bachelor's degree",
    "Master's Degree": "Master's degree",
    "Master's degree": "Master's degree",
    "Master's": "Master's degree",
    "PhD": "PhD",
    "phD": "PhD",
}

# Age groups: half-open bins [edge_i, edge_i+1) and their labels, as the survey report names them.
AGE_EDGES = [18, 24, 34, 44, 54, 100]
AGE_LABELS = ["18-24", "25-34", "35-44", "45-54", "55+"]

QUARTILES = [0.25, 0.5, 0.75]
QUARTILE_NAMES = ["q1", "median", "q3"]


def salary_head_rows(survey: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``row_id`` (file order), sorted."""
    return survey.orderBy("row_id").limit(n)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: position, name, type name, non-NULL count and row count, in one scan."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("dtype"),
                F.col(f"_nn{i}").alias("non_null"),
                F.col("_rows").alias("row_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.inline(rows))


def _comparable(df: DataFrame, name: str):
    """Doubles compared by value: -0.0 and 0.0 are one value."""
    c = F.col(name)
    if dict(df.dtypes)[name] in ("double", "float"):
        return F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def profile_distinct_counts(df: DataFrame, batch_size: int = 16) -> DataFrame:
    """Exact number of distinct non-NULL values per column.

    Several exact distinct counts in one aggregate make Spark copy every row once per column
    (an ``Expand``); columns are therefore counted in batches of ``batch_size``, one aggregate per
    batch, so a wide table never multiplies its rows by its full width.
    """
    parts = []
    for start in range(0, len(df.columns), batch_size):
        batch = list(enumerate(df.columns))[start : start + batch_size]
        counts = df.agg(*[F.count_distinct(_comparable(df, c)).alias(f"_d{i}") for i, c in batch])
        rows = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("n_distinct")) for i, c in batch]
        )
        parts.append(counts.select(F.inline(rows)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def approx_profile_distinct_counts(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct counts per column with HLL sketches (about 0.8% standard error).

    The sketches keep exact lists of hashed values while a column has few distinct values, so
    small counts come out exact.  Doubles are sketched through their text form, -0.0 folded.
    """
    def sketched(c: str):
        col = _comparable(df, c)
        if dict(df.dtypes)[c] not in ("bigint", "int", "string", "binary"):
            col = col.cast("string")
        if dict(df.dtypes)[c] == "string":
            col = F.concat(F.lit("="), col)  # the sketch leaves out empty strings
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))

    counts = df.agg(*[sketched(c).alias(f"_d{i}") for i, c in enumerate(df.columns)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("bigint").alias("n_distinct"))
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.inline(rows))


def salary_summary_stats(survey: DataFrame, col: str = "salary") -> DataFrame:
    """Mean, mean rounded half to even to 2 places, exact median and sample standard deviation."""
    median = exact_quantiles(survey, [], col, [0.5], ["median"]).select("median").scalar()
    return survey.agg(F.avg(col).alias("mean"), F.stddev_samp(col).alias("stddev")).select(
        "mean",
        F.bround("mean", 2).alias("mean_rounded"),
        median.alias("median"),
        "stddev",
    )


def segment_median(
    survey: DataFrame, job_title: str = "Data Analyst", education_level: str = "Bachelor's", col: str = "salary"
) -> DataFrame:
    """Median salary of rows matching both labels exactly (before any standardisation)."""
    segment = survey.where((F.col("job_title") == job_title) & (F.col("education_level") == education_level))
    return exact_quantiles(segment, [], col, [0.5], ["median"]).select("median")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-NULL value, most frequent first."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc())
    )


def standardize_labels(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values of ``col`` by ``mapping`` (case-sensitive); others pass unchanged."""
    return df.replace(dict(mapping), subset=[col])


def standardize_education(survey: DataFrame) -> DataFrame:
    """Map the spellings of each degree to one label (whole value, case-sensitive)."""
    return standardize_labels(survey, "education_level", EDUCATION_MAPPING)


def education_value_counts(survey: DataFrame) -> DataFrame:
    """Frequency of each education level as spelled in the raw survey."""
    return value_counts(survey, "education_level")


def education_counts_standardized(survey: DataFrame) -> DataFrame:
    """Frequency of each education level after standardisation."""
    return value_counts(standardize_education(survey), "education_level")


def bin_label(value, edges: Sequence[float] = AGE_EDGES, labels: Sequence[str] = AGE_LABELS):
    """The label of the half-open bin ``[edges[i], edges[i+1])`` holding ``value``; NULL outside."""
    expr = F.lit(None).cast("string")
    for low, high, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        expr = F.when((value >= low) & (value < high), F.lit(label)).otherwise(expr)
    return expr


def age_bins(survey: DataFrame) -> DataFrame:
    """Each answer's age group from the fixed bin edges (NULL outside [18, 100))."""
    return survey.select("row_id", "age", bin_label(F.col("age")).alias("age_group"))


def bin_counts(
    df: DataFrame, col: str, edges: Sequence[float] = AGE_EDGES, labels: Sequence[str] = AGE_LABELS
) -> DataFrame:
    """Rows per bin, every bin listed in bin order (0 when empty), from one aggregate."""
    label = bin_label(F.col(col), edges, labels)
    counts = df.agg(*[F.count(F.when(label == lab, 1)).alias(f"_n{i}") for i, lab in enumerate(labels)])
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(lab).alias("bin"), F.col(f"_n{i}").alias("n"))
            for i, lab in enumerate(labels)
        ]
    )
    return counts.select(F.inline(rows)).orderBy("position")


def age_bin_counts(survey: DataFrame) -> DataFrame:
    """Answers per age group, every group listed in bin order."""
    return bin_counts(survey, "age")


def box_stats(df: DataFrame, group: str, value: str, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Box-plot summary of ``value`` per non-NULL ``group``: ``n, q1, median, q3`` and whiskers.

    Quartiles interpolate linearly (exact) or come from mergeable sketches (``exact=False``, each a
    value of the group within ``n / accuracy`` ranks); whiskers are always exact group values.
    """
    data = df.where(F.col(group).isNotNull())
    quantiles = exact_quantiles if exact else approx_quantiles
    extra = {} if exact else {"accuracy": accuracy}
    quartiles = quantiles(data, [group], value, QUARTILES, QUARTILE_NAMES, **extra)
    return box_whiskers(data, [group], value, quartiles).select(
        group, "n", "q1", "median", "q3", "whisker_low", "whisker_high"
    )


def box_outliers(df: DataFrame, group: str, value: str, box: DataFrame | None = None) -> DataFrame:
    """Rows of a non-NULL ``group`` whose ``value`` lies strictly beyond the group's whiskers."""
    data = df.where(F.col(group).isNotNull())
    return beyond_whiskers(data, [group], value, box if box is not None else box_stats(df, group, value))


def experience_box_stats(survey: DataFrame) -> DataFrame:
    """Exact box-plot summary of years of experience per standardised education level."""
    return box_stats(standardize_education(survey), "education_level", "years_of_experience")


def experience_box_outliers(survey: DataFrame) -> DataFrame:
    """Answers beyond their education group's whiskers."""
    return box_outliers(standardize_education(survey), "education_level", "years_of_experience").select(
        "row_id", "education_level", "years_of_experience"
    )


def approx_box_stats(survey: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Box-plot summary from approximate quartiles; whiskers are exact values of the group."""
    return box_stats(standardize_education(survey), "education_level", "years_of_experience", False, accuracy)


def experience_salary_density(
    survey: DataFrame, x_step: float = 1.0, y_step: float = 10000.0, x: str = "years_of_experience", y: str = "salary"
) -> DataFrame:
    """Complete (x, y) pairs counted per grid cell ``(floor(x / x_step), floor(y / y_step))``."""
    return (
        survey.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(
            F.floor(F.col(x) / x_step).cast("bigint").alias("x_cell"),
            F.floor(F.col(y) / y_step).cast("bigint").alias("y_cell"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def experience_salary_trend(survey: DataFrame, x: str = "years_of_experience", y: str = "salary") -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` over complete pairs: ``n, slope, intercept``."""
    xc, yc = F.col(x), F.col(y)
    return survey.agg(
        F.regr_count(yc, xc).cast("bigint").alias("n"),
        F.regr_sxx(yc, xc).alias("_sxx"),
        F.regr_slope(yc, xc).alias("_slope"),
        F.regr_intercept(yc, xc).alias("_intercept"),
    ).select(
        "n",
        F.when(F.col("_sxx") > 0, F.col("_slope")).alias("slope"),
        F.when(F.col("_sxx") > 0, F.col("_intercept")).alias("intercept"),
    )


def experience_salary_trend_band(
    survey: DataFrame,
    level: float = 0.95,
    points: int = 100,
    x: str = "years_of_experience",
    y: str = "salary",
) -> DataFrame:
    """The fitted line at ``points`` evenly spaced x values with a normal-theory band for the mean.

    ``half = z * s * sqrt(1/n + (x - mean_x)^2 / Sxx)`` with ``s^2 = (Syy - Sxy^2 / Sxx) / (n - 2)``
    and ``z`` the two-sided normal quantile of ``level``.  NULL fit and band when ``n < 3`` or
    ``Sxx = 0``.
    """
    z = NormalDist().inv_cdf((1 + level) / 2)
    xc, yc = F.col(x), F.col(y)
    complete = survey.where(xc.isNotNull() & yc.isNotNull())
    stats = complete.agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(xc).alias("_mx"),
        F.regr_sxx(yc, xc).alias("_sxx"),
        F.regr_syy(yc, xc).alias("_syy"),
        F.regr_sxy(yc, xc).alias("_sxy"),
        F.regr_slope(yc, xc).alias("_slope"),
        F.regr_intercept(yc, xc).alias("_icpt"),
        F.min(xc).alias("_lo"),
        F.max(xc).alias("_hi"),
    )
    step = (F.col("_hi") - F.col("_lo")) / max(points - 1, 1)
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i")).withColumn(
        "x", F.when(F.col("_i") == points - 1, F.col("_hi")).otherwise(F.col("_lo") + F.col("_i") * step)
    )
    ok = (F.col("_n") >= 3) & (F.col("_sxx") > 0)
    fit = F.col("_icpt") + F.col("_slope") * F.col("x")
    # On an exact line rounding can leave a residual just below zero.
    residual = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    s = F.sqrt(residual / (F.col("_n") - 2))
    half = F.lit(z) * s * F.sqrt(1 / F.col("_n") + F.pow(F.col("x") - F.col("_mx"), 2) / F.col("_sxx"))
    return grid.select(
        F.col("x").cast("double").alias("x"),
        F.when(ok, fit).alias("fit"),
        F.when(ok, fit - half).alias("low"),
        F.when(ok, fit + half).alias("high"),
    )


def experience_range_label(survey: DataFrame, low: float = 10, high: float = 50) -> DataFrame:
    """Label each answer by whether its years of experience lie in ``[low, high]``."""
    return survey.select("row_id", "years_of_experience", range_label(F.col("years_of_experience"), low, high).alias("label"))


def salary_by_job_title(survey: DataFrame) -> DataFrame:
    """Answers and exact median salary per job title, whatever its case and trailing spaces."""
    salary = F.when(~F.isnan("salary"), F.col("salary"))
    titled = survey.select(F.rtrim(F.lower("job_title")).alias("job_title"), salary.alias("salary"))
    counts = titled.groupBy("job_title").agg(
        F.count(F.lit(1)).alias("answers"), F.count("salary").alias("salaries")
    )
    medians = exact_quantiles(titled, ["job_title"], "salary", [0.5], ["median_salary"]).drop("n")
    return join_group_values(counts, medians, ["job_title"], "left")
