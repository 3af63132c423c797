"""DuckDB reference queries for the salary jobs and steps, each named after its function."""

from chalkline.functions.sql import parse_date

STANDARDIZED_ROSTER = f"""
SELECT export_date, lower(institution_name) AS institution_name, lower(last_name) AS last_name,
       lower(first_name) AS first_name, age, hired AS initial_hire_date,
       lower(job_category) AS job_category, employee_annual_salary AS annual_salary,
       lower(employee_home_department) AS home_department, lower(working_title) AS working_title,
       year(hired)::INT AS hire_year, r.initial_hire_date AS raw_hire_date
FROM (SELECT *, {parse_date("initial_hire_date")} AS hired FROM salary_roster) r
"""

PAID_APPOINTMENTS = f"""
FROM ({STANDARDIZED_ROSTER}) WHERE isfinite(annual_salary) AND annual_salary > 0
"""

ROSTER_STANDARDIZE = f"""
SELECT * EXCLUDE raw_hire_date FROM ({STANDARDIZED_ROSTER})
WHERE raw_hire_date IS NULL OR initial_hire_date IS NOT NULL
"""

ROSTER_CSV_ROUND_TRIP = """
SELECT export_date, nullif(institution_name, '') AS institution_name,
       nullif(last_name, '') AS last_name, nullif(first_name, '') AS first_name, age,
       nullif(initial_hire_date, '') AS initial_hire_date, nullif(job_category, '') AS job_category,
       employee_annual_salary, nullif(employee_home_department, '') AS employee_home_department,
       nullif(working_title, '') AS working_title
FROM salary_roster
"""

_PERSON_KEY = "institution_name, last_name, first_name, initial_hire_date"

_PAY_PER_EXPORT = f"""
SELECT {_PERSON_KEY}, export_date, max(annual_salary) AS pay,
       dense_rank() OVER (ORDER BY export_date) AS export_no
FROM ({STANDARDIZED_ROSTER})
WHERE institution_name || last_name || first_name || initial_hire_date IS NOT NULL
GROUP BY {_PERSON_KEY}, export_date
"""

SALARY_HISTORY = f"""
WITH people AS ({_PAY_PER_EXPORT}),
     islands AS (
         SELECT *, export_no - row_number() OVER (PARTITION BY {_PERSON_KEY}, pay ORDER BY export_no)
                       AS run
         FROM people
     ),
     periods AS (
         SELECT {_PERSON_KEY}, pay, min(export_date) AS valid_from, max(export_no) + 1 AS export_no
         FROM islands GROUP BY {_PERSON_KEY}, pay, run
     )
SELECT {_PERSON_KEY}, valid_from, export_date AS valid_to, pay
FROM periods LEFT JOIN (SELECT DISTINCT export_no, export_date FROM people) USING (export_no)
"""

HIRE_YEAR_COHORTS = f"""
WITH people AS ({_PAY_PER_EXPORT}),
     next_time AS (SELECT {_PERSON_KEY}, export_no - 1 AS export_no, true AS stayed FROM people)
SELECT export_date, year(initial_hire_date)::INT AS hire_year, count(*) AS n_people,
       avg(pay) AS mean_pay,
       CASE WHEN export_date < (SELECT max(export_date) FROM people) THEN count(stayed) END
           AS n_stayed
FROM people LEFT JOIN next_time USING ({_PERSON_KEY}, export_no) GROUP BY export_date, hire_year
"""

SALARY_SUMMARY = f"""
SELECT export_date,
       CASE grouping(institution_name, home_department)
            WHEN 0 THEN 'department' WHEN 1 THEN 'institution' ELSE 'all' END AS level,
       institution_name, home_department, count(*) AS n_rows, sum(annual_salary) AS total_salary,
       avg(annual_salary) AS mean_salary, median(annual_salary) AS median_salary,
       max(annual_salary) AS max_salary
FROM ({PAID_APPOINTMENTS}) WHERE institution_name IS NOT NULL AND home_department IS NOT NULL
GROUP BY export_date, ROLLUP (institution_name, home_department)
"""

SALARY_OUTLIERS = f"""
WITH fenced AS (
    SELECT *, quantile_cont(annual_salary, 0.25) OVER w AS q1,
           quantile_cont(annual_salary, 0.75) OVER w AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM ({STANDARDIZED_ROSTER}) WHERE job_category IS NOT NULL AND isfinite(annual_salary)
    WINDOW w AS (PARTITION BY export_date, job_category)
)
SELECT export_date, job_category, institution_name, last_name, first_name, annual_salary,
       if(annual_salary < low, 'low', 'high') AS side, if(annual_salary < low, low, high) AS fence
FROM fenced WHERE annual_salary NOT BETWEEN low AND high
"""

FREQUENT_TITLES = f"""
SELECT working_title, count(*) AS n_rows FROM ({STANDARDIZED_ROSTER})
WHERE working_title IS NOT NULL GROUP BY working_title
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
"""

RENAMED_ROSTER = """
SELECT * RENAME (employee_annual_salary AS annual_salary,
                 employee_home_department AS home_department)
FROM salary_roster
"""

HIRE_DATE_SPELLINGS = f"""
SELECT raw_hire_date, initial_hire_date, count(*) AS n_rows FROM ({STANDARDIZED_ROSTER})
GROUP BY ALL
"""

HIRE_YEARS = f"""
SELECT export_date, hire_year, count(*) AS n_rows FROM ({STANDARDIZED_ROSTER}) GROUP BY ALL
"""
