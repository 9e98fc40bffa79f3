"""Expected results as SQL (DuckDB dialect) for the salary survey statistics."""

_COLUMNS = [
    ("row_id", "bigint"),
    ("age", "double"),
    ("gender", "string"),
    ("education_level", "string"),
    ("job_title", "string"),
    ("years_of_experience", "double"),
    ("salary", "double"),
]

_STANDARDIZED = """
  CASE education_level
    WHEN 'Bachelor''s' THEN 'Bachelor''s degree'
    WHEN 'Bachelor''s Degree' THEN 'Bachelor''s degree'
    WHEN 'Master''s Degree' THEN 'Master''s degree'
    WHEN 'Master''s degree' THEN 'Master''s degree'
    WHEN 'Master''s' THEN 'Master''s degree'
    WHEN 'PhD' THEN 'PhD'
    WHEN 'phD' THEN 'PhD'
    ELSE education_level END"""

SALARY_HEAD_ROWS = "SELECT * FROM salary_survey ORDER BY row_id LIMIT 5"

PROFILE_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS dtype, "
    f"count({c}) AS non_null, count(*) AS row_count FROM salary_survey"
    for i, (c, t) in enumerate(_COLUMNS)
)

PROFILE_DISTINCT_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM salary_survey" for c, _ in _COLUMNS
)

SALARY_SUMMARY_STATS = """
SELECT avg(salary) AS mean, round_even(avg(salary), 2) AS mean_rounded,
       quantile_cont(salary, 0.5) AS median, stddev_samp(salary) AS stddev
FROM salary_survey
"""

SEGMENT_MEDIAN = """
SELECT quantile_cont(salary, 0.5) AS median FROM salary_survey
WHERE job_title = 'Data Analyst' AND education_level = 'Bachelor''s'
"""

EDUCATION_VALUE_COUNTS = """
SELECT education_level AS value, count(*) AS n FROM salary_survey
WHERE education_level IS NOT NULL GROUP BY 1 ORDER BY n DESC
"""

STANDARDIZE_EDUCATION = f"SELECT * REPLACE ({_STANDARDIZED} AS education_level) FROM salary_survey"

EDUCATION_COUNTS_STANDARDIZED = f"""
SELECT value, count(*) AS n FROM (SELECT {_STANDARDIZED} AS value FROM salary_survey)
WHERE value IS NOT NULL GROUP BY 1 ORDER BY n DESC
"""

_AGE_GROUP = """
  CASE WHEN age >= 18 AND age < 24 THEN '18-24'
       WHEN age >= 24 AND age < 34 THEN '25-34'
       WHEN age >= 34 AND age < 44 THEN '35-44'
       WHEN age >= 44 AND age < 54 THEN '45-54'
       WHEN age >= 54 AND age < 100 THEN '55+' END"""

AGE_BINS = f"SELECT row_id, age, {_AGE_GROUP} AS age_group FROM salary_survey"

AGE_BIN_COUNTS = """
WITH b(position, bin, lo, hi) AS (
  VALUES (0, '18-24', 18, 24), (1, '25-34', 24, 34), (2, '35-44', 34, 44), (3, '45-54', 44, 54), (4, '55+', 54, 100))
SELECT CAST(position AS INTEGER) AS position, bin,
       (SELECT count(*) FROM salary_survey WHERE age >= b.lo AND age < b.hi) AS n
FROM b ORDER BY position
"""

_BOX = f"""
s AS (
  SELECT row_id, {_STANDARDIZED} AS education_level, years_of_experience AS v FROM salary_survey),
g AS (SELECT * FROM s WHERE education_level IS NOT NULL AND v IS NOT NULL),
q AS (
  SELECT education_level, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM g GROUP BY education_level),
box AS (
  SELECT q.*,
    least((SELECT min(v) FROM g WHERE g.education_level = q.education_level AND g.v >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1)
      AS whisker_low,
    greatest((SELECT max(v) FROM g WHERE g.education_level = q.education_level AND g.v <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3)
      AS whisker_high
  FROM q)
"""

EXPERIENCE_BOX_STATS = "WITH " + _BOX + "SELECT * FROM box"

EXPERIENCE_BOX_OUTLIERS = (
    "WITH "
    + _BOX
    + """SELECT g.row_id, g.education_level, g.v AS years_of_experience
FROM g JOIN box ON box.education_level = g.education_level
WHERE g.v < box.whisker_low OR g.v > box.whisker_high"""
)

EXPERIENCE_SALARY_DENSITY = """
SELECT CAST(floor(years_of_experience / 1.0) AS BIGINT) AS x_cell, CAST(floor(salary / 10000.0) AS BIGINT) AS y_cell,
       count(*) AS n
FROM salary_survey WHERE years_of_experience IS NOT NULL AND salary IS NOT NULL GROUP BY 1, 2
"""

EXPERIENCE_SALARY_TREND = """
SELECT CAST(regr_count(salary, years_of_experience) AS BIGINT) AS n,
       CASE WHEN regr_sxx(salary, years_of_experience) > 0 THEN regr_slope(salary, years_of_experience) END AS slope,
       CASE WHEN regr_sxx(salary, years_of_experience) > 0 THEN regr_intercept(salary, years_of_experience) END AS intercept
FROM salary_survey
"""

EXPERIENCE_SALARY_TREND_BAND = """
WITH c AS (
  SELECT years_of_experience AS x, salary AS y FROM salary_survey
  WHERE years_of_experience IS NOT NULL AND salary IS NOT NULL),
s AS (
  SELECT count(*) AS n, avg(x) AS mx, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
         regr_slope(y, x) AS b, regr_intercept(y, x) AS a, min(x) AS lo, max(x) AS hi FROM c),
g AS (SELECT s.*, CASE WHEN i = 99 THEN hi ELSE lo + i * (hi - lo) / 99 END AS gx FROM s, range(100) t(i)),
f AS (
  SELECT gx, n >= 3 AND sxx > 0 AS ok, a + b * gx AS fit,
         1.959963984540054 * sqrt((syy - sxy * sxy / sxx) / (n - 2)) * sqrt(1.0 / n + (gx - mx) * (gx - mx) / sxx) AS half
  FROM g)
SELECT gx AS x, CASE WHEN ok THEN fit END AS fit, CASE WHEN ok THEN fit - half END AS low,
       CASE WHEN ok THEN fit + half END AS high
FROM f
"""

EXPERIENCE_RANGE_LABEL = """
SELECT row_id, years_of_experience,
       CASE WHEN years_of_experience IS NULL THEN NULL
            WHEN years_of_experience BETWEEN 10 AND 50 THEN 'Number is in the range '
            ELSE 'Number is outside the range' END AS label
FROM salary_survey
"""

SALARY_BY_JOB_TITLE = """
SELECT rtrim(lower(job_title), ' ') AS job_title, count(*) AS answers,
       count(*) FILTER (WHERE salary IS NOT NULL AND NOT isnan(salary)) AS salaries,
       median(salary) FILTER (WHERE NOT isnan(salary)) AS median_salary
FROM salary_survey GROUP BY 1
"""
