"""Columns and fields that nobody declared. The damaged files are made up for the tests."""

import json
from datetime import date, datetime

from chalkline.plans.open_columns import standardize_all_columns
from chalkline.plans.open_fields import ingest_all_fields
from tests.support.files import make_dbase_file, write_inputs
from tests.support.rows import assert_same_rows, tuples

FETCHED_AT = datetime(2021, 3, 1)


def test_ingest_infers_types_and_stores_and_profiles_all_fields(spark, tmp_path, out):
    fields = [
        ("Name", "C", 6),
        ("N", "N", 6),
        ("Day", "D", 8),
        ("Ok", "L", 1),
        ("Mixed", "N", 2),
    ]
    rows = [
        (" Zoë", "1.5e1", "20200229", "T", 7),
        ("gone", 1, "", "T", 1),
        ("", "*", "", "?", ""),
    ]
    other_dbf = make_dbase_file(
        [(-5, "x")], [("n", "F", 4), ("MIXED", "C", 3)], end=b"", padding=bytes(40)
    )
    records = [
        {"a.b": 1, "Flag": True, "mixed": 1, "nested": [1], "none": None},
        {"A.B": 2.5, "flag": False, "mixed": "one"},
        {},
        7,
    ]
    body = json.dumps({"things": records})
    input_dir = write_inputs(
        tmp_path,
        canopy_files=[
            ("a", make_dbase_file(rows, fields, [1])),
            ("b", other_dbf),
            ("c", other_dbf[:-1]),
        ],
        api_responses=[
            (n, "things", None, FETCHED_AT, status, body)
            for n, status in enumerate([200, 500])
        ],
    )
    assert_same_rows(
        ingest_all_fields(spark, input_dir, out.root),
        [
            ("canopy", "name", "text", 3, 1, 1, 4.0),
            ("canopy", "n", "number", 3, 2, 2, 10.0),
            ("canopy", "day", "date", 3, 1, 1, None),
            ("canopy", "ok", "boolean", 3, 1, 1, None),
            ("canopy", "mixed", "text", 3, 2, 2, 2.0),
            ("things", "a.b", "number", 3, 2, 2, 3.5),
            ("things", "flag", "boolean", 3, 2, 2, None),
            ("things", "mixed", "text", 3, 2, 2, 4.0),
            ("things", "nested", "text", 3, 1, 1, 3.0),
            ("things", "none", "text", 3, 0, 0, None),
        ],
    )
    stored_df = out.table("all_fields/things").read()
    assert stored_df.dtypes[:2] == [("a.b", "double"), ("flag", "boolean")]
    report_table = out.of("ingest_all_fields").report_table
    assert tuples(report_table("rejected_files").read()) == [("c", "cut_short")]
    assert tuples(report_table("rejected_responses").read().select("verdict")) == [
        ("bad_status",)
    ]
