"""Expected results as SQL (DuckDB dialect) for the staff reports; history lists are unnested."""

HIRED_IN_OLDEST_EMPLOYEE_MONTH = """
SELECT e.business_entity_id AS employee_id, p.first_name, p.last_name, e.hire_date
FROM employee e JOIN person p ON p.business_entity_id = e.business_entity_id
WHERE month(e.hire_date) IN (
  SELECT month(hire_date) FROM employee
  WHERE birth_date = (SELECT min(birth_date) FROM employee WHERE current_flag = 1))
ORDER BY day(e.hire_date)
"""

EMPLOYEES_IN_MULTIPLE_DEPARTMENTS = """
WITH d AS (SELECT business_entity_id, unnest(department_history) AS h FROM employee)
SELECT e.business_entity_id AS employee_id, p.first_name, p.last_name
FROM employee e JOIN person p ON p.business_entity_id = e.business_entity_id
WHERE e.business_entity_id IN (
  SELECT business_entity_id FROM d GROUP BY business_entity_id HAVING count(DISTINCT h.department_id) > 1)
"""

EMPLOYEES_HIRED_IN_PEAK_YEAR = """
WITH y AS (SELECT year(hire_date) AS y, count(DISTINCT business_entity_id) AS n FROM employee GROUP BY 1)
SELECT e.business_entity_id AS employee_id, p.first_name, p.last_name
FROM employee e JOIN person p ON p.business_entity_id = e.business_entity_id
WHERE year(e.hire_date) IN (SELECT y FROM y WHERE n = (SELECT max(n) FROM y))
"""

EMPLOYEES_ABOVE_DEPARTMENT_AVG_PAY = """
WITH d AS (SELECT business_entity_id, unnest(department_history) AS h FROM employee),
open_d AS (SELECT business_entity_id, h.department_id AS department_id FROM d WHERE h.end_date IS NULL),
pay AS (SELECT business_entity_id, unnest(pay_history) AS pe FROM employee),
latest AS (
  SELECT a.business_entity_id, a.pe.rate AS rate FROM pay a
  WHERE a.pe.rate_change_date = (SELECT max(b.pe.rate_change_date) FROM pay b
                                 WHERE b.business_entity_id = a.business_entity_id)),
combo AS (
  SELECT o.business_entity_id, o.department_id, l.rate
  FROM open_d o JOIN latest l ON l.business_entity_id = o.business_entity_id),
m AS (
  SELECT department_id,
    CAST(CAST((CAST(sum(rate) * 10000 AS HUGEINT) + 50 * count(rate)) // (100 * count(rate)) AS DECIMAL(38,0)) / 100
         AS DECIMAL(38,2)) AS avg_dep_salary
  FROM combo GROUP BY department_id)
SELECT c.business_entity_id AS employee_id, p.first_name, p.last_name, c.rate, m.avg_dep_salary, c.department_id
FROM combo c JOIN m ON m.department_id = c.department_id
JOIN person p ON p.business_entity_id = c.business_entity_id
WHERE c.rate > m.avg_dep_salary
ORDER BY c.department_id, c.rate DESC
"""

EMPLOYEES_BY_LAST_NAME = """
SELECT business_entity_id, first_name, last_name FROM person
WHERE lower(last_name) = lower('Johnson') AND business_entity_id IN (SELECT business_entity_id FROM employee)
"""

EMPLOYEES_BY_DEPARTMENT_PREFIX = """
WITH d AS (SELECT business_entity_id, job_title, unnest(department_history) AS h FROM employee)
SELECT d.business_entity_id AS employee_id, p.first_name, p.last_name, d.job_title, d.h.department_id AS department_id
FROM d JOIN person p ON p.business_entity_id = d.business_entity_id
WHERE starts_with(lower(d.h.department_name), lower('P'))
"""

EMPLOYEES_WITH_PAY_CHANGE_IN_YEAR = """
WITH pay AS (SELECT business_entity_id, unnest(pay_history) AS pe FROM employee)
SELECT e.business_entity_id AS employee_id, p.first_name || ' ' || p.last_name AS full_name, e.job_title
FROM employee e JOIN person p ON p.business_entity_id = e.business_entity_id
WHERE e.business_entity_id IN (SELECT business_entity_id FROM pay WHERE year(pe.rate_change_date) = 2009)
"""

DEPARTMENT_STAFF_BY_YEAR = """
WITH d AS (SELECT business_entity_id AS id, unnest(department_history, recursive := true) FROM employee),
p AS (SELECT business_entity_id AS id, unnest(pay_history, recursive := true) FROM employee),
days AS (SELECT make_date(y, 12, 31) AS day FROM range((SELECT year(min(start_date)) FROM d), 2015) t(y)),
s AS (
  SELECT day, department_id, id, min(department_name) AS department_name
  FROM days JOIN d ON start_date <= day AND (end_date IS NULL OR end_date >= day) GROUP BY ALL),
r AS (
  SELECT day, id, avg(rate) AS rate
  FROM (SELECT day, id, rate, rate_change_date = max(rate_change_date) OVER (PARTITION BY day, id) AS newest
        FROM days JOIN p ON rate_change_date <= day)
  WHERE newest GROUP BY day, id)
SELECT CAST(year(s.day) AS INT) AS year, s.department_id, min(s.department_name) AS department_name,
       count(*) AS headcount, avg(r.rate) AS mean_rate
FROM s LEFT JOIN r ON r.day = s.day AND r.id = s.id
GROUP BY s.day, s.department_id
"""

EMPLOYMENT_PERIODS = """
WITH d AS (
  SELECT id, h.department_id AS dep, h.start_date AS a, coalesce(h.end_date, DATE '9999-12-30') AS b
  FROM (SELECT business_entity_id AS id, unnest(department_history) AS h FROM employee)
  WHERE h.start_date IS NOT NULL AND (h.end_date IS NULL OR h.end_date >= h.start_date)),
starts AS (
  SELECT DISTINCT id, a FROM d
  WHERE NOT EXISTS (SELECT 1 FROM d e WHERE e.id = d.id AND e.a < d.a AND e.b >= d.a - 1)),
spans AS (SELECT id, a AS s, lead(a) OVER (PARTITION BY id ORDER BY a) AS next FROM starts),
p AS (
  SELECT d.id, s, max(b) AS b, count(DISTINCT dep) AS departments
  FROM d JOIN spans ON spans.id = d.id AND d.a >= s AND (next IS NULL OR d.a < next) GROUP BY 1, 2)
SELECT id AS employee_id, s AS start_date, CASE WHEN b < DATE '9999-12-30' THEN b END AS end_date, departments,
       CAST(s - lag(b) OVER (PARTITION BY id ORDER BY s) - 1 AS INT) AS gap_days
FROM p
"""
