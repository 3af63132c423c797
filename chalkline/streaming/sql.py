"""DuckDB reference queries for each streaming job's result after all input is processed."""

from chalkline.plans.county import sql as county
from chalkline.plans.series import sql as series

STREAM_COUNTY_ROLLUP = f"""
FROM ({county.COUNTY_ROLLUP})
JOIN (SELECT county, state, count(*) AS n_reports FROM ({county.READABLE_REPORTS}) GROUP BY ALL)
USING (county, state)
"""

STREAM_LATEST_REPORT = f"""
SELECT county, state, date, fips, cases, deaths, masks_always
FROM ({county.DATED_REPORTS}) LEFT JOIN ({county.PREFIXED_SHARES}) USING (fips)
QUALIFY row_number() OVER (PARTITION BY county, state ORDER BY date DESC, row_id DESC) = 1
"""

STREAM_WEEKLY_REPORTS = f"""
SELECT state, date_trunc('week', date)::DATE AS week_start, count(*) AS n_rows,
       count(DISTINCT (county, date)) AS n_reports, count(DISTINCT county) AS n_counties
FROM ({county.DATED_REPORTS}) GROUP BY ALL
"""

STREAM_REVISION_ALERTS = f"""
WITH replacing AS (
    FROM ({county.DATED_REPORTS}) WHERE cases IS NOT NULL
    QUALIFY date = max(date) OVER (PARTITION BY county, state ORDER BY row_id)
)
SELECT row_id, county, state, date, cases, lag(date) OVER w AS previous_date,
       lag(cases) OVER w AS previous_cases
FROM replacing WINDOW w AS (PARTITION BY county, state ORDER BY row_id)
QUALIFY cases < previous_cases
"""

STREAM_OBSERVATIONS = f"""
SELECT series_id, date, value, response_id FROM ({series.FETCHED_RECORDS})
QUALIFY row_number() OVER (PARTITION BY series_id, date {series.NEWEST_FIRST}) = 1
"""

STREAM_PANEL_ALIGN = series.ARCHIVED_PANELS
