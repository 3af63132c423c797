"""Tests for publishing all four datasets and running jobs from the command line."""

from datetime import date, datetime

import pytest

from chalkline import cli
from chalkline.errors import OutputError
from chalkline.jobs import get_all_jobs
from chalkline.plans.publishing import publish_datasets
from tests.support.awkward import make_country_series, make_observations_body
from tests.support.files import make_dbase_file, make_workbook_file, write_inputs
from tests.support.rows import assert_same_rows, tuples

COUNTY_DAILY = [
    (0, "2021-01-02", "A", "S", "1", 5, 0),
    (1, "2021-01-01", "B", "S", "2", 7, 0),
]


def test_dataset_failure_is_isolated_and_rerun_publishes_only_failed_dataset(
    spark, tmp_path, out
):
    body = make_observations_body(("2020-01-01", "1"), ("2020-04-01", "."))
    sheet_rows = [["Initial Hire Date"], ["2005-07-01"]]
    no_canopy_dir = write_inputs(
        tmp_path / "first",
        county_daily=COUNTY_DAILY,
        mask_survey=[],
        series_catalog=make_country_series("", "Avalon"),
        api_responses=[
            (n, "observations", s, datetime(2021, 3, 1), 200, body)
            for n, s in enumerate("GFM")
        ],
        salary_workbooks=[
            ("a.xlsx", date(2021, 4, 30), make_workbook_file(sheet_rows)),
            ("no rows.xlsx", date(2021, 7, 31), make_workbook_file(sheet_rows[:1])),
        ],
    )
    with pytest.raises(OutputError, match=r"could not publish \['canopy'\]"):
        publish_datasets(spark, no_canopy_dir, out.root)
    published = [
        ("county", 2, date(2021, 1, 2)),
        ("panels", 2, date(2020, 4, 1)),
        ("salaries", 1, date(2021, 4, 30)),
    ]
    assert_same_rows(out.table("register").read(), published)

    canopy_only_dir = write_inputs(
        tmp_path / "second",
        canopy_files=[("east_canopy.dbf", make_dbase_file([(0, 3000), (10, 2000)]))],
        county_areas=[("east", 3)],
    )
    for options in ({}, {}, {"datasets": ["canopy"], "refresh": True}):
        register_df = publish_datasets(spark, canopy_only_dir, out.root, **options)
        assert_same_rows(register_df, [*published, ("canopy", 4999, None)])
    assert out.table("canopy").read().columns == ["value", "county"]


def test_cli_runs_job(spark, tmp_path, capsys):
    input_dir = write_inputs(tmp_path, county_daily=COUNTY_DAILY)
    output_path = str(tmp_path / "top")
    assert cli.main(["top_counties", input_dir, "--k", "1", "--save", output_path]) == 0
    assert tuples(spark.read.parquet(output_path)) == [("s", 1, "b", 7, 7 / 12)]
    assert cli.main(["state_eligibility", input_dir]) == 1
    assert "no input named mask_survey" in capsys.readouterr().err


def test_cli_exposes_every_job_with_its_parameters():
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in get_all_jobs())
    extract_args = parser.parse_args(
        ["state_extracts", "data", "--n", "3", "--no-replace"]
    )
    assert (
        extract_args.n,
        extract_args.replace,
        extract_args.seed,
        extract_args.out_dir,
    ) == (3, False, 42, None)
    publish_args = parser.parse_args(
        ["publish_datasets", "data", "--datasets", "county", "canopy"]
    )
    assert publish_args.datasets == ["county", "canopy"]
