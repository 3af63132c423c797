"""Schema-valid edge-case rows to append to the stored test tables.

All data is synthetic, including the people and the deliberately corrupted files.
"""

import json
from datetime import date, datetime

from tests.support.files import make_dbase_file, make_workbook_file

NAN, INF = float("nan"), float("inf")
FIRST_ID = 10**12
QUARTERLY_EMPLOYMENT_TAGS = ["employment-population ratio", "quarterly", "nsa"]
QUARTERLY_GDP_TAGS = ["gdp", "quarterly", "nsa"]


def make_series_row(series_id, title, tags, updated=None):
    return (series_id, title, tags, "Quarterly", "Units", updated, None)


def make_country_series(id_suffix, country):
    """Build a country's catalog rows for GDP (``G``) and female (``F``) and male (``M``) employment."""
    employment_title = "Employment to Population Rate: All Ages: {} for " + country
    return [
        make_series_row(
            f"G{id_suffix}", f"Gross Domestic Product for {country}", QUARTERLY_GDP_TAGS
        ),
        make_series_row(
            f"F{id_suffix}",
            employment_title.format("Females"),
            QUARTERLY_EMPLOYMENT_TAGS,
        ),
        make_series_row(
            f"M{id_suffix}",
            employment_title.format("Males"),
            [None, *QUARTERLY_EMPLOYMENT_TAGS, "nsa"],
        ),
    ]


def make_observations_body(*observations):
    return json.dumps(
        {"observations": [{"date": day, "value": value} for day, value in observations]}
    )


def _add_row_ids(rows):
    return [(FIRST_ID + i, *row) for i, row in enumerate(rows)]


def _county_daily():
    dates = [
        "2021-1-05",
        " 2021-01-05",
        "2021-01-05\n",
        "2021-13-01",
        "0000-01-01",
        "",
        None,
    ]
    fips_codes = [
        "7001.00",
        "-7001",
        "7001\n",
        "1" * 19,
        "9" * 18,
        "٧٠٠١",
        "",
        "0",
        "0.0",
        None,
    ]
    county_names = [
        'a "b", c',
        "line\r\nbreak",
        "",
        " ",
        "back\\slash",
        "<&>_x0041_",
        "\x07",
        "😀",
        "\uffee",
    ]
    county_names += [f"Ünït {n}" for n in range(8)]
    rows = [(day, "Dates", "Oddland", "990001", 5, 1) for day in dates]
    rows += [
        ("2021-01-05", f"Code {n}", "Oddland", fips, 9, 0)
        for n, fips in enumerate(fips_codes)
    ]
    rows += [
        ("2021-01-06", name, 'Quote, "State"', str(991000 + n), 100 + 7 * n, n % 4)
        for n, name in enumerate(county_names)
    ]
    rows += [
        ("2021-01-07", f"Flat {n}", "Flatland", "992000", 50, 1) for n in range(15)
    ]
    rows += [
        (
            f"2021-01-{10 + step}",
            f"Chain {n}",
            "Chainland",
            str(993000 + n + step),
            1,
            0,
        )
        for n in range(12)
        for step in (0, 1)
    ]
    non_monotonic_cases = [9, 12, None, 11, 3, -4, 20, 20, 19]
    rows += [
        (f"2020-12-{20 + n}", "Falls", "Oddland", None, cases, None)
        for n, cases in enumerate(non_monotonic_cases)
    ]
    rows += [
        ("2020-12-21", "FALLS", "ODDLAND", None, 2, 30),
        ("2021-01-05", "UNKNOWN", "X", "x", 1, 1),
    ]
    rows += [("2021-01-05", None, "Oddland", None, 1, 1)] * 2 + [(None,) * 6]
    rows += [
        ("2021-01-31", "Flood", "Oddland", "990002", n % 97, n % 5) for n in range(3000)
    ]
    return _add_row_ids(rows)


def _mask_survey():
    rows = [(str(991000 + n), 0.1, 0.1, 0.1, 0.7 - n / 30, n / 30) for n in range(17)]
    return rows + [
        ("990001", NAN, 0.2, 0.2, 0.2, NAN),
        ("0990001", None, 0.1, -0.0, INF, 1.5),
        ("990001.0", 0.2, 0.2, 0.2, 0.2, 0.2),
        ("990002", 0.2, 0.2, 0.0, 0.2, NAN),
        ("992000", 0.2, 0.2, 0.2, 0.2, 0.2),
        *[(f"copy {n}", 0.2, 0.2, 0.2, 0.2, 0.2) for n in range(40)],
        ("far away", 90.0, 0.0, 0.0, 0.0, 0.5),
    ]


def _csv_downloads():
    later = datetime(2021, 3, 1)
    earlier = datetime(2021, 1, 1)
    counts_header = "date,county,state,fips,cases,deaths\n"
    files = [
        (
            "county_counts",
            later,
            counts_header
            + "2021-02-09,Twice,Oddland,5,1,1\n2021-02-09,Twice,Oddland,6,,x",
        ),
        (
            "county_counts",
            earlier,
            counts_header + "2021-02-09,Twice,Oddland,7,99,9\n2021-02-30,A,B,1,1,1\n",
        ),
        (
            "county_counts",
            later,
            '\ufeff\r\n\r\nSTATE,"County",Cases,DATE\r\nOddland,"Fa""lls",1.0,\r\n',
        ),
        (
            "county_counts",
            later,
            counts_header + "2020-12-20,Falls,Oddland,,9,\n2021-02-01,Short,Oddland",
        ),
        (
            "county_counts",
            later,
            counts_header + '2021-02-01,"Never closed,Oddland,1,1,1\n',
        ),
        ("county_counts", later, counts_header + "2021-02-01,Long,Oddland,1,1,1,\n"),
        ("mask_use", later, "ALWAYS,COUNTYFP\n0.5,5\n1e-1,005\n0.25,x\n"),
        (
            "colleges",
            later,
            'Notes,DATE,cases,county\n"a\r\n\r\nb, ""c""",2021-02-30,-3,UNKNOWN\n""\n \n',
        ),
        (
            "colleges",
            later,
            'college,staff_cases\n5" Disk U,99999999999999999999\n"Ab"c,+1\n',
        ),
        (
            "land_grants",
            later,
            'INSTITUTION,total acres,Remaining acres\n,$$1,"-1,0.5"\nÉ,n/A,$-2\n',
        ),
        ("../odd source*~", later, "only,header,Header"),
        ("blank", later, "\ufeff\n\r\n"),
    ]
    return _add_row_ids(files)


def _series_catalog():
    long_name = "The Most Serene and Very Long Republic of Upper and Lower Farawayland"
    return [
        *make_country_series("_ODD", "the Odd Isles"),
        *make_country_series('_"QUOTED", ID', "Quoteland"),
        *make_country_series("_EMPTY", "Emptyland"),
        *make_country_series("_NEVER", "Neverfetched"),
        make_series_row(
            "G_ODD2", "GROSS DOMESTIC PRODUCT: Total for Odd Isles", QUARTERLY_GDP_TAGS
        ),
        make_series_row(
            "G_FORM",
            "Gross Domestic Product: Capital Formation for Odd Isles",
            QUARTERLY_GDP_TAGS,
        ),
        make_series_row(
            "G_BREAK", "Gross Domestic Product for Odd Isles\u2028", QUARTERLY_GDP_TAGS
        ),
        make_series_row(
            "G_LONG", f"Gross Domestic Product for X{long_name}s", QUARTERLY_GDP_TAGS
        ),
        *make_country_series("_LONG", f"Y{long_name}")[1:],
        make_series_row("NO_TITLE", None, QUARTERLY_GDP_TAGS, datetime(2021, 1, 1)),
        make_series_row("NO_TAGS", "", None),
        make_series_row("NULL_TAG", "Gross Domestic Product for", [None]),
    ]


def _series_observations():
    vintages = ["2020-01-01", "2020-02-01", "2020-03-01", "2020-04-01", "2020-05-01"]
    rows = [
        ("G_ODD", vintage, "2019-01-01", v)
        for vintage, v in zip(vintages, ["1", ".", None, "1.0", "1"])
    ]
    rows += [
        ("G_ODD", "2020-01-01", "2018-01-01", v)
        for v in ["0", "-0.0", "1e3", " 1", "1.", ".5"]
    ]
    rows += [
        ("G_ODD", "soon", "2017-01-01", "4"),
        ("G_ODD", "2020-01-01", "2016-01-01", "-8"),
    ]
    rows += [
        ("LEAP", "2020-06-01", day, "2")
        for day in ["2016-02-29", "2019-02-28", "2020-02-29"]
    ]
    rows += [
        (series_id, "2020-07-01", "2019-01-01", ".") for series_id in ["F_ODD", "M_ODD"]
    ]
    return [
        (series_id, vintage, "never", day, value)
        for series_id, vintage, day, value in rows
    ]


def _api_responses():
    earlier = datetime(2021, 3, 1)
    later = datetime(2021, 4, 1)
    days = ["2019-01-01", "2019-04-01", "2019-07-01", "2020-01-01"]
    valid_body = make_observations_body(*zip(days, ["1", "2", ".", "4.5"]))
    constant_body = make_observations_body(*zip(days, ["0.1"] * 4))
    dirty_body = make_observations_body(
        *zip(days + days + ["x"], ["1", "2", "3", "4", "7", "n/a", None, ""])
    )
    tags = [{"name": "odd", "popularity": p} for p in (1, "2", 3.0)] + [
        {"popularity": 4},
        5,
        None,
    ]
    tags += [
        {"popularity": "9", "name": "text", "group_id": "g"},
        {"name": "", "popularity": -1},
    ]
    series_metadata = [
        {"id": "NO_TITLE", "title": "Tie", "last_updated": "2021-01-01 00:00:00"},
        {"id": "NO_TAGS", "last_updated": "2021-01-01 00:00:00"},
        {"id": "NULL_TAG", "title": "Undated", "last_updated": "2021-02-30 00:00:00"},
        {"id": "BRAND_NEW", "last_updated": "yesterday"},
        {"title": "Nameless"},
    ]
    malformed_bodies = [
        "{} {}",
        valid_body + "]",
        valid_body[:-1],
        "[]",
        "null",
        "{'observations': []}",
        "",
    ]
    wrong_schema_bodies = [
        '{"Observations": []}',
        '{"observations": "[]"}',
        '{"a": {"observations": []}}',
    ]
    rows = [
        ("observations", "G_ODD", later, 200, dirty_body),
        ("observations", "G_ODD", earlier, 200, valid_body),
    ]
    rows += [
        ("observations", "G_ODD", later, 200, body)
        for body in malformed_bodies + wrong_schema_bodies
    ]
    rows += [
        ("observations", "F_ODD", later, 200, constant_body),
        ("observations", "M_ODD", later, 200, valid_body),
    ]
    rows += [
        ("observations", f'{prefix}_"QUOTED", ID', later, 200, valid_body)
        for prefix in "GFM"
    ]
    rows += [
        ("observations", f"{prefix}_EMPTY", earlier, 200, valid_body)
        for prefix in "GFM"
    ]
    rows += [
        ("observations", "G_EMPTY", later, 200, ' {"observations" : [ ]}\n'),
        ("observations", "G_NEVER", later, None, valid_body),
        ("observations", "G_NEVER", earlier, 500, None),
        ("observations", None, later, 200, valid_body),
        (
            "observations",
            "MIXED",
            later,
            200,
            valid_body.replace("[", "[7, null, [], "),
        ),
        ("tags", None, later, 200, json.dumps({"tags": tags})),
        ("seriess", "odd", later, 200, json.dumps({"seriess": series_metadata})),
        ("releases", None, later, 200, '{"releases": [1, 2]}'),
    ]
    return _add_row_ids(rows)


def _canopy_files():
    valid_rows = [(0, 2000), (10, 1500.9), (10.7, "1.5e+02"), (55, 0), (0, 5)]
    wide_fields = (
        ("Note", "C", 8),
        ("COUNT", "N", 9),
        ("Seen", "D", 8),
        ("value", "F", 6),
    )
    files = {
        "a/twin_canopy.dbf": make_dbase_file(valid_rows, end=b""),
        "b.c/twin_canopy.dbf": make_dbase_file(
            [(5, -1), *valid_rows], deleted=[0], padding=b"\0" * 263
        ),
        "wide_canopy.dbf": make_dbase_file(
            [("*é", 4000, "20200101", 0), ("", 9, "", 120)], wide_fields
        ),
        "x/blank_canopy.dbf": make_dbase_file(
            [*valid_rows, ("", 1), (3, "**"), (4, "NaN")]
        ),
        "x/minus_canopy.dbf": make_dbase_file([*valid_rows, (7, -0.5)]),
        "x/empty_canopy.dbf": make_dbase_file([]),
        "x/short_canopy.dbf": make_dbase_file(valid_rows)[:-2],
        "x/stub_canopy.dbf": make_dbase_file(valid_rows)[:9],
        "x/page_canopy.dbf": b"<html>not found</html>" * 40,
        "x/nothing_canopy.dbf": b"",
    }
    return list(files.items())


def _canopy_bins():
    rows = [
        ("twin", 0, 5000.9),
        ("twin", 0, 0.5),
        ("twin", -3, 1.0),
        ("twin", 200, 0.0),
    ]
    rows += [("wide", 0, 2.0), ("wide", 40, 3400.0), ("empty", None, None)]
    return rows + [
        ("blank", 0, NAN),
        ("blank", 1, INF),
        ("blank", 2, 9000.0),
        ("minus", 0, -0.5),
    ]


def _canopy_tiles():
    checkerboard = [100 * ((i // 32 + i) % 2) for i in range(1024)]
    rows = [("odd", row, col, [70] * 1024) for row in (-1, 0) for col in (-1, 0, 2)]
    rows += [
        ("odd", 0, 0, checkerboard),
        ("odd", 1, 0, [50, None, 255, -1, 101, 49, 100]),
    ]
    rows += [
        ("odd", 5, 5, []),
        ("odd", 6, 6, [60] * 1030),
        ("void", 0, 0, [255] * 1024),
    ]
    return _add_row_ids(rows)


def _salary_roster():
    first_snapshot = date(2020, 4, 30)
    last_snapshot = date(2021, 1, 29)
    hire_dates = [
        "2/30/2005",
        "feb 03, 2005",
        "FEB 3, 2005",
        "2005-02-03 23:59:59",
        "2005-02-03 24:00:00",
    ]
    hire_dates += ["2005-2-3", " 2/3/2005", "13/1/2005", "Foo 01, 2005", "1/1/0000", ""]
    rows = [
        (last_snapshot, "Odd U", "Dates", "D", 40, text, "Odd", 1e4, "Dept", "Clerk")
        for text in hire_dates
    ]
    rows += [
        (
            first_snapshot,
            "Odd U",
            f"Pay {n}",
            "P",
            -1,
            "1/1/2000",
            "Odd",
            salary,
            "Dept",
            None,
        )
        for n, salary in enumerate(
            [NAN, INF, -INF, -5.0, 0.0, -0.0, None, 1e-3, 1.25e7]
        )
    ]
    texts = ['"', "a\r\nb", "\r", " pad ", "\\", "#", "", "N/A", "😀"]
    rows += [
        (first_snapshot, text, text, text, None, None, text, 5e4, text, text)
        for text in texts
    ]
    rows += [
        (day, "Odd U", "Away", "A", 50, "1/1/1999", "Odd", None, None, "")
        for day in (first_snapshot, last_snapshot)
    ]
    return rows + [(date(2020, 5, 15), *[None] * 9)]


def _salary_workbooks():
    header = [
        "Institution Name",
        "LAST\n NAME",
        None,
        "First Name",
        "employee initial hire date",
    ]
    header += ["AGE", "EMPLOYEE ANNUAL SALARY", "Home Employee Department", 2021]
    rows = [
        ["Odd U", "Dates", "stray", "D", 38386.75, 40.9, 2e4, "<R&D>"],
        [],
        [None, "", None, ""],
        ["Odd U", "Texts", None, "T", "38386", "40", "1000"],
        ["Odd U", "New", None, "N", "jan 31, 2021", "40", "1000", " "],
        ["Odd U", "Far", None, "F", 1e12],
        [None, None, "only stray"],
    ]
    files = {
        "odd/shared.xlsx": make_workbook_file([header, *rows]),
        "odd/inline.xlsx": make_workbook_file([header, *rows], shared=False),
        "odd/collide.xlsx": make_workbook_file([[*header, "Employee Age"], *rows]),
        "odd/headless.xlsx": make_workbook_file([[], header, *rows]),
        "odd/bare.xlsx": make_workbook_file([header]),
        "odd/cut.xlsx": make_workbook_file([header, *rows])[:-30],
        "odd/nothing.xlsx": b"",
    }
    return [(path, date(2021, 5, 1), content) for path, content in files.items()]


def build_edge_case_rows():
    """Return the edge-case rows keyed by input table name."""
    return {
        "county_daily": _county_daily(),
        "mask_survey": _mask_survey(),
        "csv_downloads": _csv_downloads(),
        "series_catalog": _series_catalog(),
        "series_observations": _series_observations(),
        "api_responses": _api_responses(),
        "canopy_files": _canopy_files(),
        "canopy_bins": _canopy_bins(),
        "county_areas": [
            (name, 1) for name in ("twin", "wide", "blank", "minus", "empty", "short")
        ],
        "canopy_tiles": _canopy_tiles(),
        "salary_roster": _salary_roster(),
        "salary_workbooks": _salary_workbooks(),
    }
