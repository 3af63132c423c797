"""Test the jobs that ingest downloaded CSV files against Python's built-in CSV reader."""

import os
import re
from collections import defaultdict
from urllib.parse import quote

import pytest

from chalkline.plans.county import daily, dataset, extracts
from chalkline.plans.county import sql as county_sql
from chalkline.plans.downloads import loading, staging
from tests.support import plain
from tests.support.files import local
from tests.support.rows import assert_same_rows, records, tuples


@pytest.fixture(scope="module")
def downloads(sql):
    return records(sql("FROM csv_downloads"))


def compute_county_rollup(downloads, existing_rows=()):
    rollup = {row[:2]: row[2:] for row in existing_rows}
    for _, _, fields in plain.parse_csv_records(downloads, "county_counts"):
        key = plain.lower(fields.get("county")), plain.lower(fields.get("state"))
        day = plain.parse_iso_date(fields.get("date"))
        fips = plain.code(fields.get("fips"))
        is_malformed = ("date" in fields and day is None) or (
            "fips" in fields and fips is None
        )
        if None in key or key[0] == "unknown" or is_malformed:
            continue
        values = (
            plain.parse_integer(fields.get("cases")),
            plain.parse_integer(fields.get("deaths")),
            day,
        )
        *previous_maxima, first_fips = rollup.get(key, (None, None, None, fips))
        maxima = [
            max({a, b} - {None}, default=None) for a, b in zip(previous_maxima, values)
        ]
        rollup[key] = (*maxima, first_fips)
    return rollup


def test_staging_copies_only_valid_files_and_is_idempotent(
    spark, data_dir, downloads, out
):
    staging.stage_sources(spark, data_dir, out.root)
    status_df = staging.stage_sources(spark, data_dir, out.root)

    raw_dir = local(out.path("raw"))
    expected = []
    expected_files = {}
    for download in downloads:
        status, header, lines = plain.parse_csv_file(download["content"])
        shape = (len(header), len(lines)) if status == "ok" else (None, None)
        expected.append((download["file_id"], download["source"], status, *shape))
        if status == "ok":
            partition_dir = raw_dir / f"source={quote(download['source'], safe='')}"
            expected_files[partition_dir / f"{download['file_id']}.csv"] = (
                status,
                header,
                lines,
            )
    assert_same_rows(status_df, expected)
    staged = [path for path in raw_dir.rglob("*") if path.is_file()]
    assert {
        path: plain.parse_csv_file(path.read_bytes().decode()) for path in staged
    } == expected_files
    failed = [row[:3] for row in expected if row[2] != "ok"]
    assert_same_rows(
        out.of("stage_sources").report_table("failed_downloads").read(), failed
    )


def test_type_inference_uses_all_values(spark, data_dir, downloads):
    file_ids = defaultdict(set)
    values = defaultdict(list)
    for download in downloads:
        _, header, lines = plain.parse_csv_file(download["content"])
        for position, name in enumerate(header or []):
            column = download["source"], name.lower()
            file_ids[column].add(download["file_id"])
            values[column] += [
                field for line in lines for field in line[position:][:1] if field
            ]

    def infer_type(raw_values):
        if all(re.fullmatch(r"-?[0-9]{1,18}", value) for value in raw_values):
            return "bigint" if raw_values else "empty"
        return "string" if None in map(plain.number, raw_values) else "double"

    expected = [
        (*c, len(file_ids[c]), len(values[c]), infer_type(values[c])) for c in file_ids
    ]
    assert_same_rows(loading.csv_type_inference(spark, data_dir), expected)


def test_land_grant_amounts_are_parsed_as_numbers(spark, data_dir, downloads):
    headers = [
        "total acres",
        "endowment raised",
        "remaining acres",
        "royalties raised, fy 2019",
    ]
    expected = []
    for download, position, fields in plain.parse_csv_records(downloads, "land_grants"):
        raw_values = [fields.get(header, "n/a") for header in headers]
        amounts = [
            plain.number(value.removeprefix("$").replace(",", ""))
            for value in raw_values
        ]
        n_unparseable = amounts.count(None) - sum(
            v.lower() in ("n/a", "unknown") for v in raw_values
        )
        name = plain.lower(fields.get("institution"))
        expected.append((download["file_id"], position, name, *amounts, n_unparseable))
    assert_same_rows(loading.land_grant_clean(spark, data_dir), expected)


def test_college_files_are_unioned_by_name(spark, data_dir, downloads):
    expected = []
    for download, position, fields in plain.parse_csv_records(downloads, "colleges"):
        row = {name: plain.lower(fields.get(name)) for name in loading.COLLEGE_COLUMNS}
        location = row["state"], None if row["county"] == "unknown" else row["county"]
        counts = plain.parse_integer(row["cases"]), plain.parse_integer(
            row["staff_cases"]
        )
        leading_values = (
            download["file_id"],
            position,
            plain.parse_iso_date(row["date"]),
        )
        expected.append(
            (*leading_values, *location, row["college"], *counts, row["notes"])
        )
    assert_same_rows(loading.college_files_union(spark, data_dir), expected)


def test_dataset_is_rebuilt_from_downloads(spark, data_dir, downloads):
    shares_by_fips = {
        plain.code(fields.get("countyfp")): [
            plain.number(fields.get(a)) for a in dataset.ANSWERS
        ]
        for _, _, fields in plain.parse_csv_records(downloads, "mask_use")
    }
    shares_by_fips.pop(None, None)
    expected = [
        (*key, *values, *shares_by_fips.get(values[-1], [None] * 5))
        for key, values in compute_county_rollup(downloads).items()
    ]
    assert_same_rows(dataset.county_dataset_refresh(spark, data_dir), expected)


def test_incremental_rollup_is_idempotent_and_does_not_reread_history(
    spark, data_dir, sql, downloads, out, tmp_path
):
    existing_rows = tuples(sql(county_sql.COUNTY_ROLLUP))
    merged = [
        (*key, *values)
        for key, values in compute_county_rollup(downloads, existing_rows).items()
    ]
    rows_before = set(existing_rows)
    first_run_df = dataset.county_rollup_incremental(spark, data_dir, out.root)
    assert_same_rows(first_run_df, [(*row, row not in rows_before) for row in merged])

    (tmp_path / "csv_downloads.parquet").symlink_to(f"{data_dir}/csv_downloads.parquet")
    second_run_df = dataset.county_rollup_incremental(spark, str(tmp_path), out.root)
    assert_same_rows(second_run_df, [(*row, False) for row in merged])


def test_daily_upsert_applies_latest_change_and_is_idempotent(
    spark, data_dir, sql, downloads, out
):
    existing = {row[:3]: row[3:] for row in tuples(sql(county_sql.COUNTY_DAILY_LATEST))}
    merged = dict(existing)
    changes = plain.parse_csv_records(downloads, "county_counts")
    for _, _, fields in sorted(changes, key=lambda change: change[0]["fetched_at"]):
        county = plain.lower(fields.get("county"))
        state = plain.lower(fields.get("state"))
        key = county, state, plain.parse_iso_date(fields.get("date"))
        if None not in key and county != "unknown":
            counts = [
                plain.parse_integer(fields.get(name)) for name in ("cases", "deaths")
            ]
            merged[key] = (plain.code(fields.get("fips")), *counts)

    def get_expected_action(key):
        if key not in existing:
            return "inserted"
        return "unchanged" if existing[key] == merged[key] else "updated"

    first_run_df = daily.county_daily_upsert(spark, data_dir, out.root)
    assert_same_rows(
        first_run_df,
        [(*key, *values, get_expected_action(key)) for key, values in merged.items()],
    )
    second_run_df = daily.county_daily_upsert(spark, data_dir, out.root)
    assert_same_rows(
        second_run_df, [(*key, *values, "unchanged") for key, values in merged.items()]
    )


def test_builds_extracts_from_directory_of_csv_downloads(spark, tmp_path):
    county_lines = "".join(
        f"2021-01-01,County {n},North,{n},{n},0\n" for n in range(15)
    )
    files = {
        "county_counts/all.csv": "date,county,state,fips,cases,deaths\n" + county_lines,
        "mask_use/older.csv": "COUNTYFP,NEVER,RARELY,SOMETIMES,FREQUENTLY,ALWAYS\n7,1,0,0,0,0",
        "mask_use/newer.csv": "COUNTYFP,NEVER,RARELY,SOMETIMES,FREQUENTLY,ALWAYS\n7,0,0,0,0,1",
    }
    for mtime, (name, content) in enumerate(files.items()):
        path = tmp_path / "csv_downloads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
        os.utime(path, (mtime, mtime))
    extracts_df = extracts.state_extracts(
        spark, str(tmp_path), n=1, from_downloads=True
    )
    expected = [(n, 1.0 if n == 7 else None) for n in range(15)]
    assert_same_rows(extracts_df.select("fips", "masks_always"), expected)
