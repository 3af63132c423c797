"""Tests for streaming jobs, covering restarts, late data and duplicate delivery."""

import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chalkline import runtime
from chalkline.plans.county.reports import COUNTY_DAY_KEY, get_dated_reports
from chalkline.sources.inputs import read_input
from chalkline.streaming import canopy, county, results, series
from chalkline.streaming.results import ResultTable, upsert_by
from chalkline.streaming.sql import STREAM_REVISION_ALERTS
from tests.support.awkward import make_country_series, make_observations_body
from tests.support.files import make_dbase_file, make_input_table, write_inputs
from tests.support.plans import spy_on, get_final_plan, get_max_group_size
from tests.support.rows import assert_same_rows, create_df, tuples


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a helper that lands rows as a new file, runs a stream and returns its result rows."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream(stream, input_name, rows):
        if rows:
            pq.write_table(
                make_input_table(input_name, rows),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )
        return tuples(stream(spark, str(tmp_path), out.root, str(landing_dir)))

    return run_stream


def report(row_id, day, cases):
    return (row_id, f"2021-01-{day:02d}", "A", "S", "1", cases, 0)


@pytest.mark.parametrize(
    ("stream", "n_writes", "expected"),
    [
        (county.stream_county_rollup, 1, ("a", "s", 99, 0, date(2021, 1, 6), 1, 4)),
        (county.stream_latest_report, 1, ("a", "s", date(2021, 1, 6), 1, 8, 0, None)),
        (county.stream_weekly_reports, 1, ("s", date(2021, 1, 4), 4, 3, 1)),
        (
            county.stream_revision_alerts,
            2,
            (3, "a", "s", date(2021, 1, 6), 8, date(2021, 1, 5), 10),
        ),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    deliver, monkeypatch, tmp_path, stream, n_writes, expected
):
    write_inputs(tmp_path, mask_survey=[])
    deliver(stream, "county_daily", [report(0, 5, 10)])
    original_add = ResultTable.add
    written_batch_ids = []

    def add_then_crash(table, rows, batch_id):
        original_add(table, rows, batch_id)
        written_batch_ids.append(batch_id)
        if len(written_batch_ids) == n_writes:
            raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(ResultTable, "add", add_then_crash)
        deliver(
            stream,
            "county_daily",
            [report(1, 4, 99), report(2, 5, 10), report(3, 6, 8)],
        )
    assert deliver(stream, "county_daily", []) == [expected]


def test_late_response_does_not_overwrite_newer_data(deliver):
    def make_response(response_id, day, *observations):
        return (
            response_id,
            "observations",
            "S",
            datetime(2021, 3, day),
            200,
            make_observations_body(*observations),
        )

    deliver(
        series.stream_observations,
        "api_responses",
        [make_response(0, 9, ("2020-01-01", "."))],
    )
    late_response = make_response(1, 1, ("2020-01-01", "5"), ("2020-04-01", "6"))
    assert_same_rows(
        deliver(series.stream_observations, "api_responses", [late_response]),
        [("S", date(2020, 1, 1), None, 0), ("S", date(2020, 4, 1), 6.0, 1)],
    )


def test_panel_row_is_emitted_when_complete_and_updated_on_revision(deliver, tmp_path):
    write_inputs(tmp_path, series_catalog=make_country_series("", "Avalon"))

    def run_batch(*observations):
        rows = [
            (series_id, f"2020-0{month}-01", "", "2020-01-01", v)
            for series_id, month, v in observations
        ]
        return [
            row[-3:]
            for row in deliver(series.stream_panel_align, "series_observations", rows)
        ]

    assert run_batch(("G", 6, "1"), ("F", 6, "2")) == []
    assert run_batch(("M", 6, ".")) == [(1.0, 2.0, None)]
    assert run_batch(("G", 9, "0.5"), ("F", 3, "9")) == [(0.5, 2.0, None)]


def test_redelivered_file_is_deduplicated(deliver, tmp_path):
    write_inputs(tmp_path, county_areas=[("east", 3)])
    file = ("east_canopy.dbf", make_dbase_file([(0, 3000), (10, 2000)]))
    for _ in range(2):
        histogram = deliver(canopy.stream_canopy_files, "canopy_files", [file, file])
        assert_same_rows(histogram, [(0, 2999, 1), (10, 2000, 1)])


def test_alerts_are_independent_of_block_boundaries(spark, data_dir, sql):
    reports_df = get_dated_reports(read_input(spark, data_dir, "county_daily"))
    reports_df = reports_df.select("row_id", *COUNTY_DAY_KEY, "cases").dropna()
    alerts_df, _ = county.find_downward_revisions(
        reports_df, reports_df.limit(0), block_size=700
    )
    assert_same_rows(alerts_df, sql(STREAM_REVISION_ALERTS))


def make_reports_df(spark, rows):
    """Build a single-state reports DataFrame from (row_id, county, January day, cases) tuples."""
    schema = "row_id bigint, county string, state string, date date, cases bigint"
    return create_df(
        spark, schema, [(n, c, "s", date(2021, 1, day), k) for n, c, day, k in rows]
    )


def test_batch_keeps_only_latest_report_per_county(spark):
    reports_df = make_reports_df(
        spark, [(day * 10**7, "a", day, day) for day in range(1, 11)]
    )
    _, latest_df = county.find_downward_revisions(reports_df, reports_df.limit(0))
    assert tuples(latest_df) == [(10**8, "a", "s", date(2021, 1, 10), 10)]


def test_alerts_repartition_once_in_proportion_to_batch_size(deliver, monkeypatch):
    monkeypatch.setattr(runtime, "HELD_ROWS_PER_TASK", 20)
    materialize_calls = spy_on(monkeypatch, county, "materialize")
    for day in (1, 2):
        rows = [
            (400 * day + n, f"2021-01-0{day}", f"C{n}", "S", "1", -day, 0)
            for n in range(400)
        ]
        alerts = deliver(county.stream_revision_alerts, "county_daily", rows)
    assert len(alerts) == 400 and len(materialize_calls) == 2
    for (materialized_df,), _ in materialize_calls:
        plan = get_final_plan(materialized_df)
        partition_counts = re.findall(
            r"- Exchange hashpartitioning.* (\d+)\), REPARTITION_BY_NUM", plan
        )
        assert len(partition_counts) == 1 and int(partition_counts[0]) >= 20


def test_skewed_county_is_split_across_tasks(spark, monkeypatch):
    skewed_rows = [
        (n, "flood", 1 + n // 100, n - 2 * (n % 50 == 0)) for n in range(1, 2000)
    ]
    reports_df = make_reports_df(
        spark, [(0, "a", 1, 5), *skewed_rows, (2000, "a", 1, 4)]
    )
    join_calls = spy_on(monkeypatch, county, "look_up")
    alerts_df, _ = county.find_downward_revisions(
        reports_df, reports_df.limit(0), block_size=50
    )
    assert_same_rows(alerts_df.select("row_id"), zip(range(50, 2001, 50)))
    (((blocks_df, *_), _),) = join_calls
    assert get_max_group_size(blocks_df, "county", "block") == 50


@pytest.mark.parametrize("block_size", [2, 1_000_000])
def test_alerts_handle_null_duplicate_and_extreme_ids(spark, block_size):
    rows = [(-(2**63), "a", 2, 9), (-3, "a", 1, 0), (None, "a", 9, 0), (4, "a", 2, 8)]
    rows += [(4, "a", 2, 8), (5, None, 2, 7), (6, None, 3, 1), (2**63 - 1, "a", 3, 7)]
    reports_df = make_reports_df(spark, rows)
    current_df = make_reports_df(spark, [(0, "a", 1, 10)])
    alerts_df, _ = county.find_downward_revisions(reports_df, current_df, block_size)
    expected = [(-(2**63), 10), (4, 9), (2**63 - 1, 8)]
    assert_same_rows(alerts_df.select("row_id", "previous_cases"), expected)
    assert [
        *map(
            tuples,
            county.find_downward_revisions(reports_df.limit(0), current_df, block_size),
        )
    ] == [[], []]


def test_weekly_aggregation_bounds_counties_per_partition(deliver, monkeypatch):
    monkeypatch.setattr(runtime, "LIGHT_ROWS_PER_TASK", 20)
    dedup_calls = spy_on(monkeypatch, results, "latest_rows")
    join_calls = spy_on(monkeypatch, county, "keep_matching")
    rows = [(n, "2021-01-05", f"C{n}", "S", "1", 5, 0) for n in range(400)]
    weekly_counts = deliver(county.stream_weekly_reports, "county_daily", rows)
    assert weekly_counts == [("s", date(2021, 1, 4), 400, 400, 400)]
    ((county_weeks_df, *_), _), (((join_input_df, *_), _),) = dedup_calls[0], join_calls
    assert get_max_group_size(county_weeks_df, F.spark_partition_id()) <= 40
    assert join_input_df.count() == 1


def test_weekly_counts_handle_null_duplicate_and_late_rows(deliver, out):
    def run_batch(*reports):
        rows = [
            (0, day, county_name, state, None, None, None)
            for day, county_name, state in reports
        ]
        return sorted(deliver(county.stream_weekly_reports, "county_daily", rows))

    monday, tuesday = date(2021, 1, 4), "2021-01-05"
    assert run_batch((tuesday, None, "S"), (tuesday, "A", None), (None, "A", "S")) == []
    weekly_counts = run_batch(
        (tuesday, "A", "S"), (tuesday, "a", "S"), (tuesday, "", "T")
    )
    assert weekly_counts == [("s", monday, 2, 1, 1), ("t", monday, 1, 1, 1)]
    weekly_counts = run_batch(
        (tuesday, "A", "S"), ("2021-01-04", "A", "S"), ("soon", "B", "S")
    )
    assert weekly_counts == [("s", monday, 4, 2, 1), ("t", monday, 1, 1, 1)]
    assert (
        out.of_stream("stream_weekly_reports").table("weekly_reports").read().count()
        == 3
    )


def test_compaction_preserves_result_and_drops_superseded_rows(spark, out):
    result_table = ResultTable(out.table("t"), upsert_by(["key"]), compact_every=3)
    for batch_id, rows in enumerate(
        [[(1, 1), (2, 2)], [(1, None)], [(3, 3)], [(3, 4)]]
    ):
        result_table.add(create_df(spark, "key int, value int", rows), batch_id)
    assert_same_rows(result_table.read(), [(1, None), (2, 2), (3, 4)])
    assert out.table("t").read().count() == 4


def test_compaction_merges_append_only_batches_into_fewer_directories(spark, out):
    result_table = ResultTable(out.table("t"), compact_every=2)
    for batch_id in range(5):
        result_table.add(create_df(spark, "value int", [(batch_id,)]), batch_id)
    assert_same_rows(result_table.read(), zip(range(5)))
    assert (
        len({file.rpartition("/")[0] for file in result_table.read().inputFiles()}) == 2
    )
