"""Test export failure recovery, shared output directories and user-supplied sampling weights."""

from collections import Counter

import pytest

from chalkline.errors import DataQualityError, OutputError
from chalkline.plans.county import extracts
from chalkline.plans.county.dataset import load_dataset
from chalkline.plans.salary.workbooks import salary_export
from chalkline.plans.series.panels import series_panel_extracts
from chalkline.runtime import materialize
from tests.support.awkward import make_country_series, make_observations_body
from tests.support.files import local, make_workbook_file, write_inputs
from tests.support.rows import assert_same_rows, create_df, tuples
from tests.test_county import COMPLETE_SHARES, write_state_inputs
from tests.test_series import make_response_rows

GROUP_SIZES = {"a": 15, "b": 16, "c": 17, "d": 18, "e": 19, "small": 2}
WEIGHT_SCHEMA = "state string, weight double"


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    body = make_observations_body(("2020-01-01", "1"))
    workbook = make_workbook_file([["INITIAL HIRE DATE"], ["7/1/2005"], ["on file"]])
    write_inputs(
        input_dir,
        series_catalog=make_country_series("", "Avalon"),
        api_responses=make_response_rows(G=body, F=body, M=body, OTHER="{}"),
        salary_workbooks=[("staff.xlsx", None, workbook)],
    )
    return write_state_inputs(
        input_dir,
        **{state: [COMPLETE_SHARES] * size for state, size in GROUP_SIZES.items()}
    )


@pytest.fixture(scope="module")
def counties(spark, inputs):
    return materialize(load_dataset(spark, inputs))


def written_in(summary_df):
    return dict(tuples(summary_df.select("sample_id", "written_in")))


def get_extract_inodes(out):
    return {
        p.name: p.stat().st_ino
        for p in local(out.path("extracts")).iterdir()
        if p.is_file()
    }


def test_restart_writes_only_failed_file(counties, out):
    conflicting_dir = local(out.path("extracts/county_2.csv"))
    conflicting_dir.mkdir(parents=True)
    with pytest.raises(OutputError, match="1 files"):
        extracts.resume_export(counties, out, n=9, seed=1)
    inodes_before = get_extract_inodes(out)
    conflicting_dir.rmdir()
    run_by_sample = written_in(extracts.resume_export(counties, out, n=9, seed=1))
    assert run_by_sample == dict.fromkeys(range(9), 1) | {2: 2}
    assert (
        len(inodes_before) == 8
        and inodes_before.items() < get_extract_inodes(out).items()
    )


def test_jobs_share_output_dir_but_reject_conflicting_sample_params(
    spark, inputs, counties, out
):
    workbooks_df = extracts.state_workbooks(spark, inputs, out.root, n=3, seed=1)
    panels_df = series_panel_extracts(spark, inputs, out.root, n=2)
    assert (panels_df.count(), salary_export(spark, inputs, out.root).count()) == (2, 1)
    csv_rows = tuples(
        extracts.get_county_extract_files(out).read(range(3), counties.schema)
    )
    assert {row[0] for row in csv_rows} == {0, 1, 2}
    assert_same_rows(workbooks_df, csv_rows, tolerance=0)

    def read_report(job, name):
        return out.of(job).report_table(name).read()

    assert "fips" in read_report("state_workbooks", "quarantine").columns
    assert read_report("salary_export", "quarantine").count() == 1
    assert read_report("series_panel_extracts", "rejected_responses").count() == 0
    assert read_report("series_panel_extracts", "all_rejected_responses").count() == 1
    inodes_before = get_extract_inodes(out)
    for n, seed in (3, 2), (2, 1):
        with pytest.raises(OutputError, match="3 extracts drawn with seed 1"):
            extracts.export_states(counties, out, n, seed)
    assert get_extract_inodes(out) == inodes_before


def test_sampling_uses_weights_file(spark, inputs, tmp_path, out):
    path = tmp_path / "weights.csv"
    path.write_text("State,Weight\nA,3\nb,1\nc,0\nd,\nsmall,-9\n")
    rows = tuples(
        extracts.extracts_by_user_weights(spark, inputs, out.root, str(path), n=120)
    )
    assert (
        sorted(row[0] for row in rows) == list(range(120))
        and len(get_extract_inodes(out)) == 240
    )
    counts = Counter(row[1:] for row in rows)
    assert counts == pytest.approx({("a", 3.0, 15): 90, ("b", 1.0, 16): 30}, abs=18)


def test_sample_size_from_fraction_rounds_half_to_even(counties, out):
    assert extracts.export_by_weights(counties, out, fraction=0.5).count() == 2


@pytest.mark.parametrize(
    ("weights", "complaint"),
    [
        ([("a", 1.0), ("b", -1.0)], "negative"),
        ([("a", 1.0), ("A", 1.0)], "more than once"),
        ([("a", 0.0), ("small", 5.0)], "positive"),
    ],
)
def test_export_rejects_invalid_weights(spark, counties, out, weights, complaint):
    with pytest.raises(DataQualityError, match=complaint):
        extracts.export_by_weights(
            counties, out, create_df(spark, WEIGHT_SCHEMA, weights), n=2
        )
    assert not local(out.path("extracts")).exists()
