"""Expected results as SQL (DuckDB dialect) for the panel cleaning steps, written with correlated subqueries."""

_KEPT = """
kept AS (
  SELECT * FROM life_expectancy a
  WHERE row_id = (SELECT min(b.row_id) FROM life_expectancy b WHERE b.country = a.country AND b.year = a.year))
"""

COUNTRY_YEAR_DUPLICATES = """
SELECT country, year, country || CAST(year AS VARCHAR) AS joined_key, count(*) AS occurrences
FROM life_expectancy GROUP BY country, year HAVING count(*) > 1
"""

COUNTRY_YEAR_SURPLUS_ROWS = """
SELECT * FROM (
  SELECT row_id, country || CAST(year AS VARCHAR) AS joined_key,
         CAST((SELECT count(*) FROM life_expectancy b
               WHERE b.country = a.country AND b.year = a.year AND b.row_id <= a.row_id) AS INTEGER) AS row_num
  FROM life_expectancy a)
WHERE row_num > 1
"""

DEDUPLICATE_COUNTRY_YEARS = "WITH " + _KEPT + "SELECT * FROM kept"

BLANK_STATUS_ROWS = """
SELECT row_id, country, year, status, life_expectancy FROM life_expectancy WHERE status = ''
"""

BLANK_VALUE_ROWS = """
SELECT row_id, country, year, status, life_expectancy FROM life_expectancy WHERE life_expectancy = ''
"""

STATUS_VALUES = "SELECT DISTINCT status FROM life_expectancy WHERE status <> ''"

COUNTRIES_WITH_STATUS = "SELECT DISTINCT country FROM life_expectancy WHERE status = 'Developing'"


def _filled_status(table: str) -> str:
    return f"""
  CASE WHEN a.status = '' AND EXISTS (SELECT 1 FROM {table} b WHERE b.country = a.country AND b.status = 'Developing')
       THEN 'Developing'
       WHEN a.status = '' AND EXISTS (SELECT 1 FROM {table} b WHERE b.country = a.country AND b.status = 'Developed')
       THEN 'Developed'
       ELSE a.status END"""


FILL_BLANK_STATUS = f"SELECT a.* REPLACE ({_filled_status('life_expectancy')} AS status) FROM life_expectancy a"

INTERPOLATION_PREVIEW = """
SELECT r.country, r.year, r.life_expectancy,
       n.year AS next_year, n.life_expectancy AS next_life_expectancy,
       p.year AS prev_year, p.life_expectancy AS prev_life_expectancy,
       CAST(round_even((TRY_CAST(n.life_expectancy AS DECIMAL(18,6)) + TRY_CAST(p.life_expectancy AS DECIMAL(18,6))) * 5, 0)
            AS DOUBLE) / 10 AS avg_life_expectancy
FROM life_expectancy r
JOIN life_expectancy n ON n.country = r.country AND n.year = r.year + 1
JOIN life_expectancy p ON p.country = r.country AND p.year = r.year - 1
WHERE r.life_expectancy = ''
"""


def _interpolated(table: str) -> str:
    return f"""
  CASE WHEN a.life_expectancy = '' THEN
         CAST(round_even(TRY_CAST((SELECT p.life_expectancy FROM {table} p
                                   WHERE p.country = a.country AND p.year = a.year - 1 AND p.life_expectancy <> '')
                                  AS DECIMAL(18,6))
                       + TRY_CAST((SELECT n.life_expectancy FROM {table} n
                                   WHERE n.country = a.country AND n.year = a.year + 1 AND n.life_expectancy <> '')
                                  AS DECIMAL(18,6)), 0) AS DOUBLE) / 2
       ELSE TRY_CAST(a.life_expectancy AS DOUBLE) END"""


INTERPOLATE_LIFE_EXPECTANCY = (
    "WITH " + _KEPT + f"SELECT a.row_id, a.country, a.year, {_interpolated('kept')} AS life_expectancy FROM kept a"
)

CLEAN_LIFE_EXPECTANCY = (
    "WITH "
    + _KEPT
    + f"""SELECT a.* REPLACE ({_filled_status('kept')} AS status, {_interpolated('kept')} AS life_expectancy)
FROM kept a"""
)

COUNTRIES_WITH_CONFLICTING_STATUS = """
SELECT country,
       count(*) FILTER (WHERE status = 'Developing') AS developing_rows,
       count(*) FILTER (WHERE status = 'Developed') AS developed_rows,
       count(*) FILTER (WHERE status = '') AS blank_rows,
       min(year) FILTER (WHERE status = 'Developed') AS first_developed_year
FROM life_expectancy GROUP BY country
HAVING count(*) FILTER (WHERE status = 'Developing') > 0 AND count(*) FILTER (WHERE status = 'Developed') > 0
"""

UNFILLED_LIFE_EXPECTANCY = (
    "WITH "
    + _KEPT
    + """SELECT * FROM (
  SELECT a.row_id, a.country, a.year,
    CASE WHEN NOT EXISTS (SELECT 1 FROM kept p WHERE p.country = a.country AND p.year = a.year - 1) THEN 'no previous year'
         WHEN NOT EXISTS (SELECT 1 FROM kept n WHERE n.country = a.country AND n.year = a.year + 1) THEN 'no next year'
         WHEN EXISTS (SELECT 1 FROM kept b WHERE b.country = a.country AND abs(b.year - a.year) = 1 AND b.life_expectancy = '')
           THEN 'blank neighbour' END AS reason
  FROM kept a WHERE a.life_expectancy = '')
WHERE reason IS NOT NULL"""
)

SCAN_TABLE = "SELECT * FROM life_expectancy"

DELETE_SURPLUS_ROWS = DEDUPLICATE_COUNTRY_YEARS

FILL_BLANK_STATUS_BY_UPDATE = FILL_BLANK_STATUS

INTERPOLATION_ACCURACY = """
WITH k AS (
  SELECT country, year, TRY_CAST(life_expectancy AS DECIMAL(18,6)) AS v FROM life_expectancy
  QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY row_id) = 1),
c AS (
  SELECT k.country, k.v, a.v + b.v AS s FROM k JOIN k a ON a.country = k.country AND a.year = k.year - 1
  JOIN k b ON b.country = k.country AND b.year = k.year + 1 WHERE k.v IS NOT NULL AND a.v IS NOT NULL AND b.v IS NOT NULL),
m AS (SELECT country, sum(v) AS t, count(v) AS n FROM k GROUP BY country),
e AS (
  SELECT 'stored' AS rule, abs(CAST(round_even(s, 0) AS DOUBLE) / 2 - v) AS err FROM c
  UNION ALL SELECT 'preview', abs(CAST(round_even(s * 5, 0) AS DOUBLE) / 10 - v) FROM c
  UNION ALL SELECT 'country_mean', abs(CAST(m.t - c.v AS DOUBLE) / (m.n - 1) - c.v) FROM c JOIN m ON m.country = c.country)
SELECT r.rule, count(e.err) AS cases, avg(e.err) AS mean_abs_error, max(e.err) AS max_abs_error
FROM (VALUES ('stored'), ('preview'), ('country_mean')) r(rule) LEFT JOIN e ON e.rule = r.rule GROUP BY r.rule
"""
