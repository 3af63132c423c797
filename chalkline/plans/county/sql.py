"""DuckDB SQL equivalents of the county jobs and steps, each named after its function."""

from chalkline.functions.sql import integer_code, iso_date

_LOCATED_REPORTS = f"""
SELECT row_id, lower(county) AS county, lower(state) AS state, cases, deaths,
       {iso_date("date")} AS date, {integer_code("fips")} AS fips,
       d.date AS raw_date, d.fips AS raw_fips
FROM county_daily d WHERE lower(d.county) <> 'unknown' AND d.state IS NOT NULL
"""

READABLE_REPORTS = f"""
SELECT * EXCLUDE (raw_date, raw_fips) FROM ({_LOCATED_REPORTS})
WHERE (raw_date IS NULL OR date IS NOT NULL) AND (raw_fips IS NULL OR fips IS NOT NULL)
"""

DATED_REPORTS = f"SELECT * EXCLUDE (raw_date, raw_fips) FROM ({_LOCATED_REPORTS}) WHERE date IS NOT NULL"

COUNTY_ROLLUP = f"""
SELECT county, state, max(cases) AS cases, max(deaths) AS deaths, max(date) AS last_record_on,
       first(fips ORDER BY row_id) AS fips
FROM ({READABLE_REPORTS}) GROUP BY county, state
"""

PREFIXED_SHARES = f"""
SELECT fips, never AS masks_never, rarely AS masks_rarely, sometimes AS masks_sometimes,
       frequently AS masks_frequently, always AS masks_always
FROM (SELECT *, {integer_code("countyfp")} AS fips FROM mask_survey) WHERE fips IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fips ORDER BY countyfp) = 1
"""

COUNTY_SURVEY_DATASET = (
    f"FROM ({COUNTY_ROLLUP}) LEFT JOIN ({PREFIXED_SHARES}) USING (fips)"
)

STATE_ELIGIBILITY = f"""
SELECT state, count(*) AS n_counties, count(masks_never) AS n_never,
       count(masks_rarely) AS n_rarely, count(masks_sometimes) AS n_sometimes,
       count(masks_frequently) AS n_frequently, count(masks_always) AS n_always,
       n_never + n_rarely + n_sometimes + n_frequently + n_always AS n_survey_cells,
       n_counties >= 15 AND n_survey_cells >= 1 AS eligible
FROM ({COUNTY_SURVEY_DATASET}) GROUP BY state
"""

COVERAGE_CHECK = f"""
SELECT state, 'masks_' || counted[3:] AS column_name, n_counties, eligible AS blocks_export
FROM ({STATE_ELIGIBILITY})
UNPIVOT (n FOR counted IN (n_never, n_rarely, n_sometimes, n_frequently, n_always))
WHERE n = 0
"""

COUNTY_DAILY_AUDIT = f"""
WITH judged AS (
    SELECT row_id,
           county IS NULL OR state IS NULL AS no_place,
           lower(county) = 'unknown' AS unknown_county,
           date IS NULL AS no_date,
           date IS NOT NULL AND {iso_date("date")} IS NULL AS bad_date,
           fips IS NOT NULL AND {integer_code("fips")} IS NULL AS bad_fips,
           cases < 0 OR deaths < 0 AS negative_count,
           deaths > cases AS deaths_over_cases,
           county || state || date IS NOT NULL
               AND row_id < max(row_id) OVER (PARTITION BY lower(county), lower(state), date)
               AS superseded
    FROM county_daily
)
SELECT row_id, rule FROM judged UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE row_id)))
WHERE broken
"""

SURVEY_MATCH_AUDIT = f"""
WITH counties AS (SELECT county, state, fips FROM ({COUNTY_ROLLUP})),
     codes AS (SELECT fips FROM ({PREFIXED_SHARES}))
SELECT 'no_code' AS finding, * FROM counties WHERE fips IS NULL
UNION ALL
SELECT 'not_surveyed', * FROM counties ANTI JOIN codes USING (fips) WHERE fips IS NOT NULL
UNION ALL
SELECT 'shared_code', * FROM counties QUALIFY count(fips) OVER (PARTITION BY fips) > 1
UNION ALL
SELECT 'unused_survey', NULL, NULL, fips FROM codes ANTI JOIN counties USING (fips)
"""

COUNTY_IDENTITY = f"""
WITH RECURSIVE
    uses AS (SELECT DISTINCT {{'state': state, 'county': county}} AS place, fips FROM ({_LOCATED_REPORTS})),
    links AS (SELECT DISTINCT a.place, b.place AS other FROM uses a JOIN uses b USING (fips)),
    reach AS (
        SELECT place, place AS other FROM uses
        UNION
        SELECT reach.place, links.other FROM reach JOIN links ON reach.other = links.place
    )
SELECT r.place.county AS county, r.place.state AS state,
       min(r.other).county AS group_county, min(r.other).state AS group_state,
       count(DISTINCT r.other) AS n_places, count(DISTINCT u.fips) AS n_codes
FROM reach r JOIN uses u ON r.other = u.place GROUP BY r.place
"""

COUNTY_DAILY_LATEST = f"""
SELECT county, state, date, fips, cases, deaths FROM ({DATED_REPORTS})
QUALIFY row_id = max(row_id) OVER (PARTITION BY county, state, date)
"""

CASE_CURVES = f"""
SELECT county, state, date, cases FROM ({COUNTY_DAILY_LATEST}) WHERE cases IS NOT NULL
"""

DAILY_NEW_CASES = f"""
SELECT *, sum(new_cases) OVER (
           PARTITION BY county, state ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING
       ) / 7 AS avg_7d
FROM (
    SELECT *, cases - lag(cases) OVER (PARTITION BY county, state ORDER BY date) AS new_cases
    FROM ({CASE_CURVES})
)
"""

STATE_WEEKLY_TOTALS = f"""
WITH curves AS ({CASE_CURVES}),
     weeks AS (SELECT DISTINCT date_trunc('week', date)::DATE AS week_start FROM curves),
     standing AS (
         SELECT county, state, week_start, arg_max(cases, date) AS cases, max(date) AS as_of
         FROM curves JOIN weeks ON date <= week_start + 6 GROUP BY ALL
     )
SELECT state, week_start, sum(cases)::BIGINT AS cases,
       (sum(cases) - lag(sum(cases)) OVER (PARTITION BY state ORDER BY week_start))::BIGINT
           AS new_cases,
       count(*) AS n_counties, count(*) FILTER (as_of < week_start) AS n_carried
FROM standing GROUP BY state, week_start
"""

REPORTING_GAPS = f"""
WITH reported AS (SELECT DISTINCT county, state, date FROM ({DATED_REPORTS})),
     horizon AS (SELECT max(date) FROM reported),
     expected AS (
         SELECT county, state,
                unnest(generate_series(min(date), (FROM horizon), INTERVAL 1 DAY))::DATE AS date
         FROM reported GROUP BY county, state
     ),
     missing AS (
         SELECT *, date - (row_number() OVER (PARTITION BY county, state ORDER BY date))::INT AS gap
         FROM expected ANTI JOIN reported USING (county, state, date)
     )
SELECT county, state, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS n_days,
       max(date) = (FROM horizon) AS still_open
FROM missing GROUP BY county, state, gap
"""

EXACT_REPORTING_COUNTIES = f"""
WITH reports AS (SELECT date, (county, state) AS place FROM ({DATED_REPORTS})),
     days AS (SELECT date, count(*) AS n_rows, count(DISTINCT place) AS counties_day
              FROM reports GROUP BY date),
     debuts AS (SELECT min(date) AS date FROM reports GROUP BY place)
SELECT d.*,
       (SELECT count(DISTINCT place) FROM reports r WHERE r.date BETWEEN d.date - 6 AND d.date)
           AS counties_7d,
       (SELECT count(*) FROM debuts f WHERE f.date <= d.date) AS counties_so_far
FROM days d
"""

TOP_COUNTIES = f"""
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY cases DESC, county))::INT AS place,
       county, cases, cases / sum(cases) OVER (PARTITION BY state) AS share
FROM ({COUNTY_ROLLUP}) WHERE cases > 0 QUALIFY place <= 5
"""

FATALITY_POINTS = f"""
SELECT county, state, cases, deaths, masks_always AS x, deaths / cases AS y
FROM ({COUNTY_SURVEY_DATASET}) WHERE isfinite(masks_always) AND deaths IS NOT NULL AND cases > 0
"""

ELIGIBLE_STATES = f"SELECT state, n_counties FROM ({STATE_ELIGIBILITY}) WHERE eligible"

STATE_ANSWER_KEY = f"""
SELECT state, count(x) AS n_points, avg(x) AS mean_x, avg(y) AS mean_y,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS r
FROM ({ELIGIBLE_STATES}) LEFT JOIN ({FATALITY_POINTS}) USING (state) GROUP BY state
"""

MASK_FATALITY_TABLE = f"""
WITH banded AS (
         SELECT CASE WHEN x < 0.4 THEN 'low' WHEN x < 0.6 THEN 'middle' ELSE 'high' END AS m,
                CASE WHEN 50 * deaths::HUGEINT >= cases THEN 'high' ELSE 'low' END AS f
         FROM ({FATALITY_POINTS})
     ),
     cells AS (SELECT m, unnest((SELECT list(DISTINCT f) FROM banded)) AS f FROM banded GROUP BY m)
SELECT m AS mask_band, f AS fatality_band, observed, expected,
       (observed - expected) ** 2 / expected AS contribution
FROM (
    SELECT *, (SELECT count(*) FROM banded b WHERE b.m = c.m AND b.f = c.f) AS observed,
           (SELECT count(*) FROM banded b WHERE b.m = c.m)
               * (SELECT count(*) FROM banded b WHERE b.f = c.f)
               / (SELECT count(*) FROM banded) AS expected
    FROM cells c
)
"""

LOWERCASED_REPORTS = """
SELECT row_id, lower(date) AS date, lower(county) AS county, lower(state) AS state,
       lower(fips) AS fips, cases, deaths
FROM county_daily
"""

REPORTED_PLACES = """
SELECT row_id, nullif(lower(county), 'unknown') AS county, lower(state) AS state FROM county_daily
"""

REPORTED_CODES = f"""
SELECT row_id, {integer_code("d.fips")} AS fips FROM county_daily d
WHERE d.fips IS NULL OR {integer_code("d.fips")} IS NOT NULL
"""

COUNTY_PEAKS = f"SELECT * EXCLUDE fips FROM ({COUNTY_ROLLUP})"

FIRST_CODES = f"SELECT county, state, fips FROM ({COUNTY_ROLLUP})"

REPORTS_WITH_SHARES = f"""
FROM (SELECT row_id, date, county, state, fips, cases, deaths FROM ({READABLE_REPORTS}))
LEFT JOIN ({PREFIXED_SHARES}) USING (fips)
"""

ESSENTIAL_COLUMNS = (
    f"SELECT county, state, COLUMNS('^masks_') FROM ({COUNTY_SURVEY_DATASET})"
)

REPORTING_STATES = f"SELECT DISTINCT state FROM ({READABLE_REPORTS})"

LARGE_STATES = (
    f"SELECT state, n_counties FROM ({STATE_ELIGIBILITY}) WHERE n_counties >= 15"
)

FILLED_FIELDS_PER_STATE = f"""
SELECT state, count(*) AS n_rows, count(fips) AS n_fips, count(cases) AS n_cases,
       count(deaths) AS n_deaths, n_fips + n_cases + n_deaths AS n_filled
FROM ({READABLE_REPORTS}) GROUP BY state
"""

SORTED_COUNTIES = f"FROM ({COUNTY_ROLLUP}) ORDER BY state, county"

NUMBERED_COUNTIES = f"""
SELECT county, state, row_number() OVER (ORDER BY state, county) - 1 AS position
FROM ({COUNTY_ROLLUP})
"""

COUNTIES_OF_STATE = f"""
FROM ({COUNTY_SURVEY_DATASET})
WHERE state = (SELECT first(state ORDER BY n_counties DESC, state) FROM ({STATE_ELIGIBILITY}))
"""

SORT_AND_NUMBER = """
SELECT row_id,
       row_number() OVER (ORDER BY state NULLS LAST, county NULLS LAST, date NULLS LAST, row_id) - 1
           AS position,
       state, county, date
FROM county_daily
"""
