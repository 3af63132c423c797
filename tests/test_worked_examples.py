"""Tests that check job results and quarantine reports against hand-computed values."""

import json
from datetime import date, datetime

from chalkline.plans.county import audits, daily, draws, steps
from chalkline.plans.salary.roster import roster_standardize
from chalkline.plans.series import archive, catalog, responses
from tests.support.files import write_inputs
from tests.support.rows import assert_same_rows, tuples

REPORTS = [
    (0, "2021-01-01", "Birch", "North", "1", 5, 6),
    (1, "2021-01-01", "BIRCH", "north", "x1", 4, 0),
    (2, "2021-02-30", "Alder", "North", "2", -1, None),
    (3, None, "Unknown", "North", None, 1, 0),
    (4, "2021-01-01", "Alder", None, "2", 1, 0),
]


def read_report_rows(out, job, name, *columns):
    return sorted(tuples(out.of(job).report_table(name).read().select(*columns)))


def test_county_audit_and_daily_latest_quarantine_invalid_rows(spark, tmp_path, out):
    input_dir = write_inputs(tmp_path, county_daily=REPORTS)
    violations = [
        (0, "deaths_over_cases"),
        (0, "superseded"),
        (1, "bad_fips"),
        (2, "bad_date"),
    ]
    violations += [
        (2, "negative_count"),
        (3, "no_date"),
        (3, "unknown_county"),
        (4, "no_place"),
    ]
    assert_same_rows(audits.county_daily_audit(spark, input_dir, out.root), violations)
    latest_df = daily.county_daily_latest(spark, input_dir, out.root)
    assert tuples(latest_df) == [("birch", "north", date(2021, 1, 1), None, 4, 0)]
    assert (
        read_report_rows(out, "county_daily_audit", "quarantine", "row_id", "rule")
        == violations
    )
    quarantined = read_report_rows(
        out, "county_daily_latest", "quarantine", "row_id", "reason"
    )
    assert quarantined == [(2, "bad_date"), (3, "no_place"), (4, "no_place")]


def test_sorted_counties_orders_by_state_and_county(spark, data_dir):
    county_keys = tuples(
        steps.sorted_counties(spark, data_dir).select("state", "county")
    )
    assert len(county_keys) > 1 and county_keys == sorted(county_keys)


def test_negative_weight_is_reported_and_never_sampled(spark, tmp_path, out):
    state_cases = [("up", 1), ("down", -1)] * 15
    input_dir = write_inputs(
        tmp_path,
        county_daily=[
            (n, None, f"c{n}", state, "1", cases, 0)
            for n, (state, cases) in enumerate(state_cases)
        ],
        mask_survey=[("1", *[0.2] * 5)],
    )
    assert {
        row[1] for row in tuples(draws.draw_weighted(spark, input_dir, out.root))
    } == {"up"}
    assert read_report_rows(out, "draw_weighted", "negative_weights", "*") == [
        ("down", -15)
    ]


def test_current_observations_use_latest_valid_vintage(spark, tmp_path, out):
    rows = [
        (1, "2020-01-01", "9"),
        (2, "2020-01-01", "."),
        (3, "2020-01-01", "1,204.5"),
    ]
    rows += [
        (2, "2020-04-01", "3"),
        (2, "2020-04-01", "4"),
        (2, "2020-04-01", "."),
        (2, "Q3", "1"),
    ]
    rows = [("S", f"2020-0{month}-01", "", day, value) for month, day, value in rows]
    input_dir = write_inputs(tmp_path, series_observations=rows)
    vintage = date(2020, 2, 1)
    assert_same_rows(
        archive.observations_current(spark, input_dir, out.root),
        [("S", date(2020, 1, 1), None, vintage), ("S", date(2020, 4, 1), 4.0, vintage)],
    )
    quarantined = read_report_rows(
        out, "observations_current", "quarantine", "raw_value", "reason"
    )
    assert quarantined == [("1", "bad_date"), ("1,204.5", "bad_value")]


def test_tag_list_is_deduplicated_and_failed_responses_are_rejected(
    spark, tmp_path, out
):
    def make_page(response_id, day, status, *tags):
        return (
            response_id,
            "tags",
            None,
            datetime(2021, 3, day),
            status,
            json.dumps({"tags": tags}),
        )

    pages = [
        make_page(
            0,
            2,
            200,
            {"name": "gdp", "popularity": 5},
            {"name": "gdp", "popularity": "high"},
        ),
        make_page(
            1,
            1,
            200,
            {"name": "gdp", "group_id": "gen"},
            {"name": "GDP", "popularity": 3},
            {},
        ),
        make_page(2, 3, 500, {"name": "gdp", "popularity": 9}),
    ]
    input_dir = write_inputs(tmp_path, api_responses=pages)
    expected = [("gdp", None, None, 3), ("GDP", None, 3, 1)]
    assert_same_rows(catalog.tag_list_load(spark, input_dir, out.root), expected)
    responses.response_check(spark, input_dir, out.root)
    for job in "tag_list_load", "response_check":
        rejected = read_report_rows(
            out, job, "rejected_responses", "response_id", "verdict"
        )
        assert rejected == [(2, "bad_status")]


def test_unparseable_hire_date_is_quarantined(spark, tmp_path, out):
    hire_dates = ["7/1/2005", "on file", None]
    rows = [
        (date(2021, 1, 29), "U", "Doe", "Jo", 40, hire_date, "x", 1.0, "y", "z")
        for hire_date in hire_dates
    ]
    result_df = roster_standardize(
        spark, write_inputs(tmp_path, salary_roster=rows), out.root
    )
    assert_same_rows(result_df.select("hire_year"), [(2005,), (None,)])
    assert read_report_rows(
        out, "roster_standardize", "quarantine", "raw_hire_date"
    ) == [("on file",)]
