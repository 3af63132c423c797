"""The readers. The damaged and foreign files here are all made up for the tests."""

import time
from datetime import date

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chalkline.errors import SchemaError
from chalkline.functions.dates import serial_to_date
from chalkline.sources import csv_files, responses
from chalkline.sources.inputs import read_input
from tests.support import plain
from tests.support.rows import assert_same_rows, create_df, records, tuples

CSV_FRAGMENTS = st.sampled_from(["a", "é", " ", ",", ",", '"', '""', "\n", "\r\n"])


@settings(max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(
        st.lists(CSV_FRAGMENTS, max_size=25).map("".join), min_size=100, max_size=100
    )
)
def test_csv_parsing_matches_python_csv_reader(spark, contents):
    files_df = create_df(
        spark,
        "content string",
        [(prefix + c,) for c in contents for prefix in ("", ",,,,\n")],
    )
    for content, status, header, lines in tuples(csv_files.parse_csv_files(files_df)):
        actual = (status, header, lines) if status == "ok" else (status, None, None)
        assert actual == plain.parse_csv_file(content), content


def test_parses_very_long_and_wide_csv_files(spark):
    long_field = 'a ""b"",\r\n' * 200_000
    n_columns = 20_000
    content = ",".join(['"h"'] * n_columns) + f'\n"{long_field}"' + "\n\nx" * 100_000
    parsed_df = csv_files.parse_csv_files(
        create_df(spark, "content string", [(content,), (content + ',"',)])
    )
    sizes_df = parsed_df.select(
        "status", F.size("header"), F.length(F.col("records")[0][0])
    )
    assert tuples(sizes_df) == [
        ("ok", n_columns, 8 * 200_000),
        ("malformed", n_columns, 8 * 200_000),
    ]


def test_read_csv_infers_schema_and_handles_quoted_fields(spark, tmp_path):
    path = tmp_path / "grants.csv"
    path.write_text(
        'Name,Acres,"Raised, FY 2019"\n"The ""North""\nCollege",120000,"$12,500"\n B\\,,N/A\n'
    )
    df = csv_files.read_csv(spark, str(path), line_breaks=True)
    assert df.dtypes == [
        ("Name", "string"),
        ("Acres", "int"),
        ("Raised, FY 2019", "string"),
    ]
    assert tuples(df) == [
        ('The "North"\nCollege', 120000, "$12,500"),
        (" B\\", None, "N/A"),
    ]


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(SchemaError, match="no input named county_areas"):
        read_input(spark, str(tmp_path), "county_areas")


@pytest.mark.parametrize("known_kinds", [["k"], []])
def test_valid_response_requires_single_json_object_with_records_array(
    spark, known_kinds
):
    bodies_by_verdict = {
        "ok": [' {"k" : []}\n', '{"end": {"a": 1}, "k": [1, {"a": 1}, null]}'],
        "no_records": [
            "{}",
            '{"K": []}',
            '{"k": null}',
            '{"k": {"k": []}}',
            '{"k": "none"}',
        ],
        "bad_json": [
            None,
            "",
            "[]",
            "null",
            "<html>",
            "{} x",
            "{},{}",
            "{}]",
            '{"k": [{"a": 1}',
        ]
        + [
            "{'k': []}",
            '{"k": [1,]}',
            '{"k": [NaN]}',
            '{"k": ["\n"]}',
            '{"end": tru, "k": []}',
        ],
    }
    expected = {
        body: verdict
        for verdict, bodies in bodies_by_verdict.items()
        for body in bodies
    }
    df = create_df(
        spark, "text string, kind string, status int", [(b, "k", 200) for b in expected]
    )
    checked_df = responses.check_responses(
        df.withColumn("body", F.col("text")), known_kinds
    )
    assert dict(tuples(checked_df.select("text", "verdict"))) == expected


def test_multi_partition_csv_preserves_row_order_and_quarantines_bad_rows(
    spark, tmp_path, out, configure
):
    configure("spark.sql.files.maxPartitionBytes", "8k")
    lines = [f"2021-01-01,Alder,North,1001,{cases},0" for cases in range(2000)]
    lines[700], lines[1500] = "2021-01-01,Alder", "2021-01-01,Alder,North,1001,n/a,0"
    path = tmp_path / "county_daily.csv"
    path.write_text("\n".join(["date,county,state,fips,cases,deaths", *lines]))
    assert (
        csv_files.read_csv(spark, str(path), inferSchema=False).rdd.getNumPartitions()
        > 5
    )

    valid_df = read_input(spark, str(tmp_path), "county_daily", out).select(
        "row_id", "cases"
    )
    assert_same_rows(valid_df, [(n, n) for n in range(2000) if n not in (700, 1500)])
    quarantined_df = (
        out.report_table("unreadable_county_daily").read().select("row_id", "reason")
    )
    assert_same_rows(quarantined_df, [(700, "wrong_field_count"), (1500, "bad_cases")])
