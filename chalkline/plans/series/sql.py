"""DuckDB SQL equivalents of the series jobs and steps, each named after its function."""

from chalkline.functions.sql import iso_date, plain_number

_VALIDATED_RESPONSES = """
SELECT *, CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
               WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
               WHEN json_type(document -> kind) IS DISTINCT FROM 'ARRAY' THEN 'no_records'
               ELSE 'ok' END AS verdict
FROM (SELECT *, try_cast(body AS JSON) AS document FROM api_responses)
"""

_RECORDS = f"""
SELECT response_id, kind, request, fetched_at, unnest(records) AS record,
       (generate_subscripts(records, 1) - 1)::INT AS record_no
FROM (SELECT *, json_extract(document -> kind, '$[*]') AS records FROM ({_VALIDATED_RESPONSES}))
WHERE verdict = 'ok'
"""

NEWEST_FIRST = "ORDER BY fetched_at DESC, response_id DESC, record_no DESC"

RESPONSE_CHECK = f"""
SELECT response_id, kind, verdict,
       CASE WHEN verdict = 'ok' THEN json_array_length(document -> kind)::BIGINT END AS n_records
FROM ({_VALIDATED_RESPONSES})
"""

TAG_LIST_LOAD = f"""
SELECT record ->> 'name' AS name, record ->> 'group_id' AS group_id,
       CASE WHEN json_type(record -> 'popularity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'popularity' AS BIGINT) END AS popularity,
       count(*) OVER (PARTITION BY name) AS n_records
FROM ({_RECORDS}) WHERE kind = 'tags' AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name {NEWEST_FIRST}) = 1
"""

SERIES_META_LOAD = f"""
SELECT id, record ->> 'title' AS title, record ->> 'frequency' AS frequency,
       record ->> 'units' AS units,
       try_strptime(record ->> 'last_updated', '%Y-%m-%d %H:%M:%S') AS last_updated, response_id
FROM (SELECT *, record ->> 'id' AS id FROM ({_RECORDS})) WHERE kind = 'seriess' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id {NEWEST_FIRST}) = 1
"""

CATALOG_UPSERT = f"""
WITH paired AS (
    SELECT id, stored, fetched,
           CASE WHEN stored.id IS NULL THEN 'inserted'
                WHEN fetched.id IS NULL THEN 'untouched'
                WHEN fetched.last_updated > coalesce(stored.last_updated, '-infinity')
                    THEN 'updated'
                ELSE 'stale' END AS action,
           action IN ('inserted', 'updated') AS takes
    FROM series_catalog stored FULL JOIN ({SERIES_META_LOAD}) fetched USING (id)
)
SELECT id, if(takes, fetched.title, stored.title) AS title,
       if(stored.tags IS NULL, NULL, coalesce(list_aggregate(stored.tags, 'string_agg', ';'), ''))
           AS tags,
       if(takes, fetched.frequency, stored.frequency) AS frequency,
       if(takes, fetched.units, stored.units) AS units,
       if(takes, fetched.last_updated, stored.last_updated) AS last_updated, action
FROM paired
"""

SERIES_TAG_SEARCH = """
SELECT 'employment' AS search_name, id, title FROM series_catalog
WHERE list_has_all(tags, ['employment-population ratio', 'quarterly', 'nsa'])
UNION ALL
SELECT 'gdp', id, title FROM series_catalog WHERE list_has_all(tags, ['gdp', 'quarterly', 'nsa'])
UNION ALL
SELECT 'live_gdp', id, title FROM series_catalog
WHERE list_contains(tags, 'gdp') AND NOT list_has_any(tags, ['sa', 'discontinued'])
"""

RAW_OBSERVATION_RECORDS = f"""
SELECT response_id, request, record_no, record ->> 'realtime_start' AS realtime_start,
       record ->> 'realtime_end' AS realtime_end, record ->> 'date' AS date,
       record ->> 'value' AS value
FROM ({_RECORDS}) WHERE kind = 'observations'
"""

_IS_PARSEABLE = f"""
{iso_date("r.date")} IS NOT NULL
AND (r.value IS NULL OR r.value = '.' OR {plain_number("r.value")} IS NOT NULL)
"""

FETCHED_RECORDS = f"""
SELECT r.request AS series_id, {iso_date("r.date")} AS date, {plain_number("r.value")} AS value,
       fetched_at, response_id, record_no
FROM ({RAW_OBSERVATION_RECORDS}) r JOIN api_responses USING (response_id)
WHERE r.request IS NOT NULL AND {_IS_PARSEABLE}
"""

OBSERVATIONS_LOAD = f"""
SELECT series_id, date, value FROM ({FETCHED_RECORDS})
WHERE response_id IN (
    SELECT first(response_id ORDER BY fetched_at DESC, response_id DESC) FROM ({_VALIDATED_RESPONSES})
    WHERE kind = 'observations' AND verdict = 'ok' GROUP BY request
)
QUALIFY record_no = max(record_no) OVER (PARTITION BY series_id, date)
"""

CLEAN_ARCHIVE = f"""
SELECT series_id, {iso_date("r.date")} AS date, {plain_number("r.value")} AS value,
       {iso_date("realtime_start")} AS vintage
FROM series_observations r WHERE vintage IS NOT NULL AND {_IS_PARSEABLE}
"""

OBSERVATIONS_CURRENT = f"""
FROM ({CLEAN_ARCHIVE})
QUALIFY row_number()
    OVER (PARTITION BY series_id, date ORDER BY vintage DESC, value DESC NULLS LAST) = 1
"""

OBSERVATIONS_UPSERT = f"""
SELECT series_id, date, if(f.date IS NULL, s.value, f.value) AS value, s.value AS old_value,
       CASE WHEN s.date IS NULL THEN 'inserted'
            WHEN f.date IS NOT NULL AND f.value IS DISTINCT FROM s.value THEN 'revised'
            ELSE 'unchanged' END AS action
FROM ({OBSERVATIONS_CURRENT}) s FULL JOIN ({OBSERVATIONS_LOAD}) f USING (series_id, date)
"""

OBSERVATION_VINTAGES = f"""
WITH vintages AS (
         SELECT series_id, date, vintage, max(value) AS value FROM ({CLEAN_ARCHIVE}) GROUP BY ALL
     ),
     islands AS (
         SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY vintage)
                 - row_number() OVER (PARTITION BY series_id, date, value ORDER BY vintage) AS run
         FROM vintages
     )
SELECT series_id, date, (row_number() OVER w - 1)::INT AS revision, value,
       min(vintage) AS valid_from, lead(min(vintage)) OVER w AS valid_to
FROM islands GROUP BY series_id, date, value, run
WINDOW w AS (PARTITION BY series_id, date ORDER BY min(vintage))
"""

_EMPLOYMENT_TITLE_PATTERN = "Employment to Population Rate: All Ages: (Females|Males)"

EMPLOYMENT_TITLES = f"""
SELECT id, title FROM series_catalog
WHERE regexp_matches(title, '^{_EMPLOYMENT_TITLE_PATTERN}') AND NOT contains(title, 'DISCONTINUED')
"""

TITLE_ENDINGS = r"""
SELECT id, nullif(regexp_extract(lower(title), 'for\s*(the)?\s*([A-z\s]+)$', 2), '') AS country
FROM series_catalog
"""


def _build_candidates_sql(frequency: str) -> str:
    return rf"""
SELECT id, lower(regexp_extract(title, '{_EMPLOYMENT_TITLE_PATTERN}', 1)) AS role,
       nullif(lower(regexp_extract(title, '^{_EMPLOYMENT_TITLE_PATTERN}\sfor\s(the\s)?([A-z\s]+)$', 3)), '')
           AS country
FROM series_catalog SEMI JOIN ({EMPLOYMENT_TITLES}) USING (id)
WHERE list_has_all(tags, ['employment-population ratio', '{frequency}', 'nsa'])
UNION ALL
SELECT id, 'gdp', country FROM series_catalog JOIN ({TITLE_ENDINGS}) USING (id)
WHERE list_has_all(tags, ['gdp', '{frequency}', 'nsa'])
  AND starts_with(lower(title), 'gross domestic product')
  AND NOT contains(lower(title), 'euro/ecu series')
"""


def _build_bundles_sql(frequency: str) -> str:
    return f"""
WITH candidates AS ({_build_candidates_sql(frequency)}),
     sole AS (FROM candidates QUALIFY count(*) OVER (PARTITION BY country, role) = 1)
SELECT country, g.id AS gdp_id, f.id AS females_id, m.id AS males_id
FROM candidates g JOIN sole f USING (country) JOIN sole m USING (country)
WHERE g.role = 'gdp' AND f.role = 'females' AND m.role = 'males'
"""


def _build_panels_sql(bundles: str, observations: str) -> str:
    return f"""
WITH observations AS ({observations})
SELECT b.*, g.date, g.value AS gdp, f.value AS females, m.value AS males
FROM ({bundles}) b
JOIN observations g ON g.series_id = gdp_id
JOIN observations f ON f.series_id = females_id AND f.date = g.date
JOIN observations m ON m.series_id = males_id AND m.date = g.date
"""


_CANDIDATES = _build_candidates_sql("quarterly")

SERIES_BUNDLES = _build_bundles_sql("quarterly")

SERIES_PANELS = _build_panels_sql(SERIES_BUNDLES, OBSERVATIONS_LOAD)

ARCHIVED_PANELS = _build_panels_sql(SERIES_BUNDLES, OBSERVATIONS_CURRENT)

ANNUAL_PANELS = f"""
SELECT *, country IN (SELECT country FROM ({SERIES_BUNDLES})) AS has_quarterly
FROM ({_build_panels_sql(_build_bundles_sql("annual"), OBSERVATIONS_LOAD)})
"""

BUNDLE_MATCH_AUDIT = f"""
WITH counted AS (
    SELECT *, count(*) FILTER (role = 'females') OVER w AS f,
           count(*) FILTER (role = 'males') OVER w AS m
    FROM ({_CANDIDATES}) WINDOW w AS (PARTITION BY country)
)
SELECT id, if(role = 'gdp', 'gdp', 'employment') AS role, country,
       CASE WHEN country IS NULL THEN 'unparsed' WHEN f > 1 OR m > 1 THEN 'ambiguous'
            WHEN f = 0 AND m = 0 THEN 'no_employment' WHEN f = 0 OR m = 0 THEN 'one_gender'
            ELSE 'no_gdp' END AS reason
FROM counted
WHERE id NOT IN (SELECT unnest([gdp_id, females_id, males_id]) FROM ({SERIES_BUNDLES}))
"""

COUNTRY_NAME_SUGGESTIONS = f"""
WITH countries AS (
         SELECT country, bool_and(role = 'gdp') AS only_gdp, bool_and(role <> 'gdp') AS no_gdp
         FROM ({_CANDIDATES}) GROUP BY country
     ),
     near AS (
         SELECT g.country AS gdp_country, e.country, levenshtein(g.country, e.country) AS edits
         FROM (FROM countries WHERE only_gdp) g
         JOIN (FROM countries WHERE no_gdp) e ON levenshtein(g.country, e.country) <= 2
     )
SELECT gdp_country, first(country ORDER BY edits, country) AS employment_country,
       min(edits)::INT AS distance, count(*) AS n_candidates
FROM near GROUP BY gdp_country
"""

REFETCH_LIST = f"""
WITH needed AS (
    SELECT series_id, country, count(*) AS n_bundles
    FROM (SELECT country, unnest([gdp_id, females_id, males_id]) AS series_id
          FROM ({SERIES_BUNDLES}))
    GROUP BY ALL
)
SELECT series_id, country, n_bundles, count(response_id) AS n_attempts,
       first(status ORDER BY fetched_at DESC, response_id DESC) AS last_status
FROM needed LEFT JOIN ({_VALIDATED_RESPONSES}) ON request = series_id AND kind = 'observations'
GROUP BY ALL HAVING count(*) FILTER (verdict = 'ok') = 0
"""

SERIES_GROWTH = f"""
WITH points AS ({OBSERVATIONS_CURRENT})
SELECT a.series_id, a.date, a.value, b.value AS year_ago,
       100 * (a.value - b.value) / nullif(b.value, 0) AS growth_pct
FROM points a LEFT JOIN points b
  ON a.series_id = b.series_id AND year(a.date) = year(b.date) + 1
 AND month(a.date) = month(b.date) AND day(a.date) = day(b.date)
"""

KNOWN_QUARTERS = f"""
SELECT series_id, date, value FROM ({OBSERVATIONS_CURRENT})
WHERE value IS NOT NULL AND day(date) = 1 AND month(date) IN (1, 4, 7, 10)
  AND series_id IN (SELECT id FROM series_catalog WHERE frequency = 'Quarterly')
"""

SERIES_GAP_FILL = f"""
WITH known AS ({KNOWN_QUARTERS}),
     calendar AS (
         SELECT series_id,
                unnest(generate_series(min(date), max(date), INTERVAL 3 MONTH))::DATE AS date
         FROM known GROUP BY series_id
     )
SELECT c.series_id, c.date,
       if(a.date = c.date, a.value, a.value + (b.value - a.value)
           * date_diff('quarter', a.date, c.date) / date_diff('quarter', a.date, b.date)) AS value,
       a.date <> c.date AS filled
FROM calendar c
ASOF JOIN known a ON a.series_id = c.series_id AND c.date >= a.date
ASOF JOIN known b ON b.series_id = c.series_id AND c.date <= b.date
"""

EMPLOYMENT_GENDER_GAP = f"""
SELECT *, (rank() OVER (PARTITION BY year ORDER BY gap))::INT AS gap_rank
FROM (
    SELECT country, year(date)::INT AS year, count(*)::INT AS n_periods, avg(females) AS females,
           avg(males) AS males, round(avg(males - females), 6) AS gap
    FROM (SELECT DISTINCT country, date, females, males FROM ({SERIES_PANELS})) p
    WHERE p.females IS NOT NULL AND p.males IS NOT NULL GROUP BY ALL
)
"""

PANEL_ANSWER_KEY = f"""
WITH panels AS ({SERIES_PANELS}),
     lagged AS (
         SELECT *, unnest(['females', 'males']) AS gender
         FROM (SELECT gdp_id, date, gdp, unnest([0, 1, 2, 3, 4]) AS lag_quarters FROM panels)
     ),
     pairs AS (
         SELECT a.*, if(gender = 'females', b.females, b.males) AS rate,
                a.gdp + rate IS NOT NULL AS whole
         FROM lagged a LEFT JOIN panels b
           ON a.gdp_id = b.gdp_id AND b.date = (a.date + to_months(3 * lag_quarters))::DATE
     )
SELECT gdp_id, gender, lag_quarters, count(*) FILTER (whole) AS n_pairs,
       CASE WHEN n_pairs >= 3 AND count(DISTINCT gdp) FILTER (whole) > 1
                 AND count(DISTINCT rate) FILTER (whole) > 1 THEN corr(gdp, rate) END AS r
FROM pairs GROUP BY gdp_id, gender, lag_quarters
"""

ARCHIVE_WITHOUT_VINTAGE = "SELECT series_id, date, value FROM series_observations"

ARCHIVED_NUMBERS = f"""
SELECT series_id, date AS raw_date, r.value AS raw_value, {plain_number("r.value")} AS value
FROM series_observations r
"""

EMPLOYMENT_TITLE_PARTS = rf"""
SELECT id, regexp_replace(clause, '(?s)\sfor\s.*', '') AS gender,
       CASE WHEN regexp_matches(clause, '\sfor\s')
            THEN regexp_extract(clause, '(?s)\sfor\s(the\s)?(.*)', 2) END AS country
FROM (SELECT id, nullif(regexp_extract(title, ':\s+([A-z\s]+)$', 1), '') AS clause
      FROM ({EMPLOYMENT_TITLES}))
"""

DESCRIBED_CANDIDATES = f"""
SELECT id, role, country, title, units FROM ({_CANDIDATES}) JOIN series_catalog USING (id)
"""

GDP_WITH_EMPLOYMENT = f"""
SELECT country, id AS gdp_id FROM ({_CANDIDATES})
WHERE role = 'gdp' AND country IN (SELECT country FROM ({_CANDIDATES}) WHERE role <> 'gdp')
"""

EMPLOYMENT_BY_GENDER = f"""
SELECT country, any_value(id) FILTER (role = 'females') AS females,
       any_value(id) FILTER (role = 'males') AS males
FROM ({_CANDIDATES}) WHERE role <> 'gdp' AND country IS NOT NULL
GROUP BY country HAVING count(*) = count(DISTINCT role)
"""

PARTIAL_BUNDLES = (
    f"FROM ({GDP_WITH_EMPLOYMENT}) JOIN ({EMPLOYMENT_BY_GENDER}) USING (country)"
)
