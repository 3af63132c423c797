"""Tests for the series jobs that sample, export files, fit models or infer countries."""

import json
import math
import re
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from chalkline.errors import DataQualityError
from chalkline.plans.series import (
    analysis,
    archive,
    catalog,
    countries,
    panels,
    responses,
    steps,
)
from chalkline.plans.series import sql as series_sql
from tests.support import plain
from tests.support.awkward import (
    QUARTERLY_GDP_TAGS,
    make_country_series,
    make_observations_body,
    make_series_row,
)
from tests.support.files import read_csv_rows, local, write_inputs
from tests.support.rows import assert_same_rows, group_rows, records, tuples


def make_response_rows(**bodies):
    return [
        (response_id, "observations", series_id, datetime(2021, 3, 1), 200, body)
        for response_id, (series_id, body) in enumerate(bodies.items())
    ]


def test_panels_match_worked_example_and_report_exclusions(spark, tmp_path, out):
    ambiguous_series = make_country_series("_T", "Twice")
    input_dir = write_inputs(
        tmp_path,
        series_catalog=[
            *make_country_series("_B", "the Blue Isles"),
            *make_country_series("_D", "Dorn")[:2],
            *ambiguous_series,
            ("M_T2", *ambiguous_series[2][1:]),
            make_series_row(
                "G_B2",
                "Gross Domestic Product: Total for Blue Isles",
                QUARTERLY_GDP_TAGS,
            ),
            make_series_row(
                "G_B3",
                "Gross Domestic Product (Euro/ECU Series) for Blue Isles",
                QUARTERLY_GDP_TAGS,
            ),
        ],
        api_responses=make_response_rows(
            G_B=make_observations_body(
                ("2020-01-01", "100.5"), ("2020-04-01", "."), ("2020-07-01", "1")
            ),
            F_B=make_observations_body(
                ("2020-01-01", "55.1"), ("2020-04-01", "54"), ("2020-07-01", "2")
            ),
            M_B=make_observations_body(
                ("2020-01-01", "65.2"), ("2020-04-01", "63"), ("2020-07-01", "?")
            ),
            G_B2="{}",
        ),
    )
    panel_key = ("blue isles", "G_B", "F_B", "M_B")
    assert_same_rows(
        panels.series_panels(spark, input_dir, out.root),
        [
            (*panel_key, date(2020, 1, 1), 100.5, 55.1, 65.2),
            (*panel_key, date(2020, 4, 1), None, 54.0, 63.0),
        ],
    )

    def read_report(name, *columns):
        return tuples(
            out.of("series_panels").report_table(name).read().select(*columns)
        )

    assert read_report("ambiguous_countries", "country", "n_males") == [("twice", 2)]
    assert read_report("rejected_responses", "request", "verdict") == [
        ("G_B2", "no_records")
    ]
    assert read_report("bundles_without_data", "gdp_id", "role") == [("G_B2", "gdp")]
    assert read_report("quarantined_records", "raw_value", "reason") == [
        ("?", "bad_value")
    ]


def test_each_sample_exports_one_complete_panel(spark, data_dir, sql, out):
    exported = records(panels.series_panel_extracts(spark, data_dir, out.root))
    gdp_id_by_sample = {row["sample_id"]: row["gdp_id"] for row in exported}
    panel_rows = group_rows(sql(series_sql.SERIES_PANELS), "gdp_id")
    expected = [
        (n, *row.values())
        for n in range(200)
        for row in panel_rows[gdp_id_by_sample[n]]
    ]
    assert_same_rows(exported, expected, tolerance=0)
    sample_counts = Counter(gdp_id_by_sample.values())
    mean = 200 / len(panel_rows)
    assert all(
        abs(sample_counts[gdp_id] - mean) <= 5 * math.sqrt(mean) + 3
        for gdp_id in panel_rows
    )

    extracts_dir = local(out.path("extracts"))
    for sample_id, gdp_id in gdp_id_by_sample.items():
        rows = panel_rows[gdp_id]
        header, *lines = read_csv_rows(extracts_dir / f"panel_{sample_id}.csv")
        sheet = plain.parse_sheet_cells(
            (extracts_dir / f"panel_{sample_id}.xlsx").read_bytes()
        )
        assert header == ["date", gdp_id, rows[0]["females_id"], rows[0]["males_id"]]
        assert [line[0] for line in lines] == sorted(str(row["date"]) for row in rows)
        assert list(sheet.pop(1).values()) == header
        assert [row.get(1) for row in sheet.values()] == [
            plain.number(line[1]) for line in lines
        ]


def test_extracts_raise_and_write_nothing_without_panels(spark, tmp_path, out):
    input_dir = write_inputs(
        tmp_path, series_catalog=make_country_series("_A", "Avalon"), api_responses=[]
    )
    with pytest.raises(DataQualityError):
        panels.series_panel_extracts(spark, input_dir, out.root)
    assert not local(out.path("extracts")).exists()


def test_observations_load_filters_by_series_ids(spark, data_dir, sql):
    rows_by_series = group_rows(sql(series_sql.OBSERVATIONS_LOAD), "series_id")
    selected_ids = sorted(rows_by_series)[:2]
    loaded_df = responses.observations_load(spark, data_dir, series_ids=selected_ids)
    assert_same_rows(
        loaded_df,
        [row for series_id in selected_ids for row in rows_by_series[series_id]],
    )


def test_observations_load_reads_directory_of_json_responses(spark, tmp_path):
    responses_dir = tmp_path / "api_responses" / "observations"
    responses_dir.mkdir(parents=True)
    (responses_dir / "GDP.1.json").write_text(
        make_observations_body(("2020-01-01", "7"))
    )
    (responses_dir / "GONE.json").write_text('{"error_code": 404}')
    loaded_df = responses.observations_load(spark, str(tmp_path))
    assert tuples(loaded_df) == [("GDP.1", date(2020, 1, 1), 7.0)]


def test_single_series_names_value_column_after_series_id(spark, data_dir, sql):
    rows_by_series = group_rows(sql(series_sql.OBSERVATIONS_CURRENT), "series_id")
    longest_id = min(
        rows_by_series,
        key=lambda series_id: (-len(rows_by_series[series_id]), series_id),
    )
    series_df = steps.single_series(spark, data_dir)
    assert series_df.columns == ["date", longest_id]
    assert_same_rows(
        series_df, [(row["date"], row["value"]) for row in rows_by_series[longest_id]]
    )


def test_tag_search_accepts_delimited_string(spark, data_dir, sql):
    result_df = catalog.series_tag_search(
        spark, data_dir, wanted="gdp", excluded="sa;discontinued"
    )
    expected = sql(
        f"SELECT id FROM ({series_sql.SERIES_TAG_SEARCH}) WHERE search_name = 'live_gdp'"
    )
    assert_same_rows(result_df.select("id"), expected)


def test_observations_upsert_is_idempotent(spark, data_dir, out):
    first_run_rows = tuples(archive.observations_upsert(spark, data_dir, out.root))
    rerun_df = archive.observations_upsert(spark, data_dir, out.root)
    assert_same_rows(
        rerun_df, [(*row[:3], row[2], "unchanged") for row in first_run_rows]
    )


def test_catalog_upsert_is_idempotent(spark, data_dir, sql, out):
    first_run_rows = tuples(catalog.catalog_upsert(spark, data_dir, out.root))
    rerun_df = catalog.catalog_upsert(spark, data_dir, out.root)
    rerun_actions = {"inserted": "stale", "updated": "stale"}
    assert_same_rows(
        rerun_df,
        [(*row[:-1], rerun_actions.get(row[-1], row[-1])) for row in first_run_rows],
    )
    notes_df = out.table("series_catalog").read().select("id", "notes").dropna()
    assert_same_rows(
        notes_df, sql("SELECT id, notes FROM series_catalog WHERE notes IS NOT NULL")
    )


def test_forecasts_match_numpy_least_squares_fit(spark, data_dir, sql):
    expected = []
    for series_id, rows in group_rows(
        sql(series_sql.KNOWN_QUARTERS), "series_id"
    ).items():
        t = np.array([row["date"].year * 4 + row["date"].month // 3 for row in rows])
        if np.bincount(t % 4, minlength=4).min() < 2:
            continue
        design_matrix = np.column_stack([t - t.max(), np.eye(4)[t % 4]])
        slope, *intercepts = np.linalg.lstsq(
            design_matrix, [row["value"] for row in rows]
        )[0].tolist()
        for horizon in range(1, 5):
            year, quarter = divmod(int(t.max()) + horizon, 4)
            forecast_date = date(year, 3 * quarter + 1, 1)
            expected.append(
                (
                    series_id,
                    forecast_date,
                    slope * horizon + intercepts[quarter],
                    slope,
                    len(rows),
                )
            )
    assert_same_rows(
        analysis.series_forecast(spark, data_dir), expected, tolerance=1e-8
    )


def test_country_extraction_handles_any_position_and_spelling_variants(spark, tmp_path):
    country_by_title = {
        "Harbour Freight in Côte-Verte: Dry Goods": "cote verte",
        "HARBOUR FREIGHT IN UPPER MARLAND: DRY GOODS": "upper marland",
        "Harbour Freight in Newcomia: Dry Goods": "newcomia",
        "Harbour Freight in Upper Marlend: Dry Goods": "upper marland",
        "the Marland Market Basket Gauge": "marland",
        "Demand for Housing, Garland (DISCONTINUED)": "garland",
        "Gross Domestic Product by Outlay for Cote Vaerte ": "cote verte",
        "World Price of Salt": None,
        "Salt " * 1000 + "in Garland" + " Pepper" * 1000: "garland",
        "Gross Domestic Product for" + " Far" * 300: " ".join(["far"] * 300),
        "": None,
        None: None,
    }
    country_names = ["Côte-Verte", "Upper Marland", "the Marland", "Garland"]
    reference_rows = [
        row
        for i, name in enumerate(country_names)
        for row in make_country_series(i, name)
    ]
    test_rows = [
        make_series_row(f"X{i}", title, []) for i, title in enumerate(country_by_title)
    ]
    input_dir = write_inputs(tmp_path, series_catalog=reference_rows + test_rows)
    extracted = records(countries.title_country_extraction(spark, input_dir))
    assert {
        row["title"]: row["country"] for row in extracted if row["id"][0] == "X"
    } == country_by_title


def test_extracted_countries_agree_with_held_out_area_tags(spark, data_dir, sql):
    country_by_id = {
        r["id"]: r["country"]
        for r in records(countries.title_country_extraction(spark, data_dir))
    }
    tags = tuples(
        sql("SELECT id, unnest(tags) FROM series_catalog WHERE title IS NOT NULL")
    )
    area_countries = [
        (tag, country_by_id[series_id])
        for series_id, tag in tags
        if re.fullmatch(r"area \d+", tag or "")
    ]

    def count_same_label_pairs(labels):
        return sum(math.comb(size, 2) for size in Counter(labels).values())

    n_agreeing_pairs = count_same_label_pairs(
        labels for labels in area_countries if labels[1]
    )
    assert n_agreeing_pairs >= 0.98 * count_same_label_pairs(
        area for area, _ in area_countries
    )
    assert n_agreeing_pairs >= 0.98 * count_same_label_pairs(
        country for _, country in area_countries if country
    )


def test_builds_panels_from_saved_responses_only(spark, tmp_path, out):
    gdp, *employment = (
        {"id": row[0], "title": row[1]} for row in make_country_series("", "Avalon")
    )
    annual = gdp | {"id": "ANNUAL"}
    bodies = {
        "seriess/gdp": json.dumps({"seriess": [gdp, annual]}),
        "seriess/quarterly": json.dumps({"seriess": [gdp, gdp]}),
        "seriess/employment-population ratio;quarterly": json.dumps(
            {"seriess": employment}
        ),
        "seriess/annual": "<html>",
    }
    for value, name in enumerate(["G", "F", "M", "ANNUAL"]):
        bodies[f"observations/{name}"] = make_observations_body(
            ("2020-01-01", str(value))
        )
    for name, body in bodies.items():
        path = tmp_path / "api_responses" / f"{name}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)

    panels_df = panels.search_page_panels(spark, str(tmp_path), out.root)
    assert tuples(panels_df) == [
        ("avalon", "G", "F", "M", date(2020, 1, 1), 0.0, 1.0, 2.0)
    ]
    out = out.of("search_page_panels")
    assert tuples(out.report_table("unsearched_tags").read()) == [("nsa",)]
    assert tuples(out.report_table("rejected_searches").read().select("request")) == [
        ("annual",)
    ]
