"""Tests for the salary jobs: workbook ingestion, history, estimation, prediction and linkage."""

import math
import random
import re
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from chalkline.errors import OutputError
from chalkline.plans.salary import (
    answer_keys,
    linkage,
    people,
    roster,
    statistics,
    workbooks,
)
from chalkline.plans.salary import sql as salary_sql
from tests.support import plain
from tests.support.files import read_csv_rows, local, make_workbook_file, write_inputs
from tests.support.rows import assert_same_rows, group_rows, records, tuples

EXPORTS = [date(2020, 1, 31), date(2020, 4, 30), date(2020, 7, 31), date(2020, 10, 30)]
PAID_WITH_CATEGORY = (
    f"FROM ({salary_sql.PAID_APPOINTMENTS}) WHERE job_category IS NOT NULL"
)


def column_name(header):
    return re.sub(r"\s+", "_", header.lower()).replace("employee_", "")


def make_appointment(
    export_index,
    last_name,
    first_name="Ann",
    hired="2005-07-01",
    age=40,
    pay=1.0,
    department="Art",
):
    """A roster row of a person who is made up for the test."""
    return (
        EXPORTS[export_index],
        "Odd U",
        last_name,
        first_name,
        age,
        hired,
        "Staff",
        pay,
        department,
        "Clerk",
    )


@pytest.fixture(scope="module")
def sheets(sql):
    """Map each readable workbook's path to its headers by position and data rows by row number."""
    sheets_by_path = {}
    for path, _, content in tuples(sql("FROM salary_workbooks")):
        if (cells := plain.parse_sheet_cells(content)) is not None:
            header_row = cells.pop(1, {})
            sheets_by_path[path] = {
                p: h if isinstance(h, str) else f"{h:g}" for p, h in header_row.items()
            }, cells
    return sheets_by_path


@pytest.fixture(scope="module")
def exported(sheets):
    rows = []
    for path, (headers, data) in sheets.items():
        positions = {
            column_name(header): position for position, header in headers.items()
        }
        if len(positions) < len(headers) or "initial_hire_date" not in positions:
            continue
        for row_number, cells in data.items():
            record = {name: cells.get(position) for name, position in positions.items()}
            strings = {
                name: value.lower()
                for name, value in record.items()
                if isinstance(value, str)
            }
            numbers = {
                name: value
                for name, value in record.items()
                if isinstance(value, float)
            }
            hire_date = raw_hire_date = record["initial_hire_date"]
            if isinstance(raw_hire_date, float):
                hire_date = (
                    date(1899, 12, 30) + timedelta(int(raw_hire_date))
                    if raw_hire_date < 2e6
                    else None
                )
            elif raw_hire_date is not None:
                hire_date = plain.parse_hire_date(raw_hire_date)
            if raw_hire_date is None or hire_date is not None:
                rows.append(
                    (
                        path,
                        row_number,
                        *map(
                            strings.get, ["institution_name", "last_name", "first_name"]
                        ),
                    )
                    + (int(numbers["age"]) if "age" in numbers else None, hire_date)
                    + (strings.get("job_category"), numbers.get("annual_salary"))
                    + (
                        strings.get("home_department"),
                        strings.get("working_title"),
                        numbers.get("fte"),
                    )
                    + (hire_date and hire_date.year,)
                )
    return rows


def test_export_contains_all_valid_rows(spark, data_dir, exported, out):
    result_df = workbooks.salary_export(spark, data_dir, out.root)
    assert_same_rows(result_df, exported)

    sorted_keys = sorted(row[:2] for row in exported)
    parts = [
        read_csv_rows(part)
        for part in sorted(local(out.path("salaries.csv")).glob("*.csv"))
    ]
    assert [
        (line[0], int(line[1])) for part in parts for line in part[1:]
    ] == sorted_keys
    header, *sheet_rows = plain.parse_sheet_cells(
        local(out.path("salaries.xlsx")).read_bytes()
    ).values()
    assert list(header.values()) == parts[0][0] == result_df.columns
    assert [(row[0], row[1]) for row in sheet_rows] == sorted_keys


def test_export_reads_workbook_directory_and_reports_invalid_files(
    spark, tmp_path, out
):
    header = ["LAST NAME", "INITIAL HIRE DATE", "EMPLOYEE ANNUAL  SALARY"]
    # The employees and the file defects are synthetic test data.
    files = {
        "good": make_workbook_file(
            [header, ["DOE", "JUL 01, 2005", 81000.5], ["Roe", "on file", 1]]
        ),
        "duplicate_column": make_workbook_file([[*header, "Annual Salary"]]),
        "no_hire_date": make_workbook_file([header[:1], ["Poe"]]),
        "unreadable": b"PK not a workbook",
    }
    (tmp_path / "salary_workbooks").mkdir()
    for name, content in files.items():
        (tmp_path / "salary_workbooks" / f"{name}.xlsx").write_bytes(content)

    result_df = workbooks.salary_export(spark, str(tmp_path), out.root)
    columns = ["last_name", "initial_hire_date", "annual_salary", "hire_year"]
    assert tuples(result_df.select(*columns)) == [
        ("doe", date(2005, 7, 1), 81000.5, 2005)
    ]
    out = out.of("salary_export")
    rejected = tuples(out.report_table("rejected_workbooks").read())
    assert len(rejected) == 3 and all(
        path.endswith(f"/{reason}.xlsx") for path, reason in rejected
    )
    assert tuples(out.report_table("quarantine").read().select("raw_hire_date")) == [
        ("on file",)
    ]
    with pytest.raises(OutputError, match="exists already"):
        workbooks.salary_export(spark, str(tmp_path), out.root)


def test_header_audit_lists_every_header(spark, data_dir, sheets):
    expected = []
    for path, (headers, data) in sheets.items():
        name_counts = Counter(map(column_name, headers.values()))
        for position, header in headers.items():
            name = column_name(header)
            n_filled = sum(position in row for row in data.values())
            expected.append(
                (path, position, header, name, name_counts[name] > 1, n_filled)
            )
    assert_same_rows(workbooks.workbook_header_audit(spark, data_dir), expected)


def test_snapshot_diff_finds_every_change(spark, data_dir, sql, exported):
    def get_max_salary_by_person(appointments):
        salaries = {}
        for person, salary in appointments:
            if None not in person:
                salaries.setdefault(person, set()).add(salary)
        return {
            person: max(values - {None}, default=None)
            for person, values in salaries.items()
        }

    roster_rows = tuples(sql(salary_sql.ROSTER_STANDARDIZE))
    latest_date = max(row[0] for row in roster_rows)
    old = get_max_salary_by_person(
        ((*row[1:4], row[5]), row[7]) for row in roster_rows if row[0] == latest_date
    )
    new = get_max_salary_by_person(((*row[2:5], row[6]), row[8]) for row in exported)
    common_institutions = {person[0] for person in old} & {person[0] for person in new}
    changes = {person: "joined" for person in new.keys() - old.keys()}
    changes |= {person: "left" for person in old.keys() - new.keys()}
    changes |= {p: "pay_changed" for p in old.keys() & new.keys() if old[p] != new[p]}
    expected = [
        (*p, change, old.get(p), new.get(p))
        for p, change in changes.items()
        if p[0] in common_institutions
    ]
    assert_same_rows(people.salary_snapshot_diff(spark, data_dir), expected)


def test_history_loads_exports_incrementally(spark, tmp_path, out):
    pay_by_name = {
        "Steady": [1.0] * 4,
        "Raised": [1.0, 1.0, 2.0, 2.0],
        "Away": [None, 0, None, None],
    }
    for run, export_index in enumerate([0, 1, 2, 3, 3]):
        rows = [
            make_appointment(export_index, name, pay=p[export_index])
            for name, p in pay_by_name.items()
            if p[export_index] != 0
        ]
        input_dir = write_inputs(tmp_path / str(run), salary_roster=rows)
        history_df = people.salary_history(spark, input_dir, out.root)
    assert_same_rows(
        history_df.select("last_name", "valid_from", "valid_to", "pay"),
        [
            ("steady", EXPORTS[0], None, 1.0),
            ("raised", EXPORTS[0], EXPORTS[2], 1.0),
            ("raised", EXPORTS[2], None, 2.0),
            ("away", EXPORTS[0], EXPORTS[1], None),
            ("away", EXPORTS[2], None, None),
        ],
    )


def test_reload_overwrites_only_matching_export(spark, tmp_path, out):
    initial_dir = write_inputs(
        tmp_path / "1",
        salary_roster=[make_appointment(0, "A"), make_appointment(1, "B")],
    )
    reload_dir = write_inputs(tmp_path / "2", salary_roster=[make_appointment(1, "C")])
    roster.roster_standardize(spark, initial_dir, out.root)
    roster_df = roster.roster_standardize(spark, reload_dir, out.root)
    assert_same_rows(
        roster_df.select("export_date", "last_name"),
        [(EXPORTS[0], "a"), (EXPORTS[1], "c")],
    )


@pytest.fixture(scope="module")
def salaries(sql):
    groups = group_rows(sql(PAID_WITH_CATEGORY), "export_date", "job_category")
    return {
        key: np.array([row["annual_salary"] for row in rows])
        for key, rows in groups.items()
    }


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir, salaries):
    rows = tuples(statistics.approx_salary_quantiles(spark, data_dir))
    expected = [
        (*key, p, len(group))
        for key, group in salaries.items()
        for p in statistics.PERCENTILES
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for export_date, category, percentile, n, salary in rows:
        group = salaries[export_date, category]
        assert salary in group
        assert (group < salary).sum() <= (percentile / 100 + 0.005) * n + 1
        assert (group <= salary).sum() >= (percentile / 100 - 0.005) * n - 1


def test_bootstrap_matches_analytic_standard_error(spark, data_dir, salaries):
    rows = tuples(statistics.bootstrap_mean_salary(spark, data_dir))
    expected = [(*key, len(group), group.mean()) for key, group in salaries.items()]
    assert_same_rows([row[:4] for row in rows], expected)
    for export_date, category, n, mean, std_error, low, high in rows:
        group = salaries[export_date, category]
        assert group.min() <= low <= high <= group.max()
        if n >= 100:
            analytic_se = group.std() / math.sqrt(n)
            assert std_error == pytest.approx(analytic_se, rel=0.25)
            assert (
                1 <= (mean - low) / analytic_se <= 3.5
                and 1 <= (high - mean) / analytic_se <= 3.5
            )


def one_hot_encode(labels):
    levels, index = np.unique(np.array(labels, dtype=object), return_inverse=True)
    return list(levels), np.eye(len(levels))[index]


def test_two_way_effects_match_direct_least_squares_fit(spark, data_dir, sql):
    cells = tuples(
        sql(
            "SELECT institution_name, job_category, count(*), avg(ln(annual_salary)) "
            f"FROM ({PAID_WITH_CATEGORY}) WHERE institution_name IS NOT NULL GROUP BY ALL"
        )
    )
    institutions, categories, counts, means = zip(*cells)
    design = np.hstack([one_hot_encode(institutions)[1], one_hot_encode(categories)[1]])
    sqrt_weights = np.sqrt(counts)
    fitted = (
        design
        @ np.linalg.lstsq(
            design * sqrt_weights[:, None], np.multiply(means, sqrt_weights)
        )[0]
    )
    expected = [(*cell, value) for cell, value in zip(cells, fitted)]
    assert_same_rows(answer_keys.pay_two_way_effects(spark, data_dir), expected)


def test_regression_matches_direct_least_squares_fit(spark, data_dir, sql):
    rows = records(sql(f"{PAID_WITH_CATEGORY} AND hire_year IS NOT NULL"))
    categories, indicators = one_hot_encode([row["job_category"] for row in rows])
    years = [row["export_date"].year - row["hire_year"] for row in rows]
    design = np.column_stack([years, indicators])
    y = np.log([row["annual_salary"] for row in rows])
    estimates, (rss,), *_ = np.linalg.lstsq(design, y)
    variances = (
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(y) - len(estimates))
    )
    terms = ["years", *[f"category={category}" for category in categories]]
    expected = [
        (*term_stats, len(y))
        for term_stats in zip(terms, estimates, np.sqrt(variances))
    ]
    assert_same_rows(answer_keys.salary_regression(spark, data_dir), expected)


def test_regression_handles_insufficient_data(spark, tmp_path):
    rows = [
        make_appointment(0, "A", pay=1.0),
        make_appointment(0, "B", hired="2004-01-01", pay=math.e),
    ]
    exact_fit_df = answer_keys.salary_regression(
        spark, write_inputs(tmp_path / "a", salary_roster=rows)
    )
    assert_same_rows(
        exact_fit_df, [("years", 1.0, None, 2), ("category=staff", -15.0, None, 2)]
    )
    constant_input_dir = write_inputs(tmp_path / "b", salary_roster=rows[:1] * 3)
    assert answer_keys.salary_regression(spark, constant_input_dir).isEmpty()


def test_category_prediction_is_no_worse_than_mode_per_title_baseline(
    spark, data_dir, sql, out
):
    rows = records(sql(salary_sql.STANDARDIZED_ROSTER))
    latest_date = max(row["export_date"] for row in rows)
    train_rows = [
        r
        for r in rows
        if r["export_date"] < latest_date and r["job_category"] is not None
    ]

    def get_mode_category(examples):
        counts = Counter(example["job_category"] for example in examples)
        return min(counts, key=lambda category: (-counts[category], category))

    mode_by_title = {
        t: get_mode_category(r)
        for t, r in group_rows(train_rows, "working_title").items()
        if t is not None
    }
    overall_mode = get_mode_category(train_rows)
    predictions = tuples(answer_keys.job_category_prediction(spark, data_dir, out.root))
    columns = ["working_title", "home_department", "annual_salary", "job_category"]
    test_rows = [
        [row[name] for name in columns]
        for row in rows
        if row["export_date"] == latest_date
    ]
    assert_same_rows([row[:4] for row in predictions], test_rows)
    assert {row[4] for row in predictions} <= {
        row["job_category"] for row in train_rows
    }

    labelled_rows = [row for row in predictions if row[3] is not None]
    accuracy = np.mean([row[3] == row[4] for row in labelled_rows])
    baseline = np.mean(
        [row[3] == mode_by_title.get(row[0], overall_mode) for row in labelled_rows]
    )
    assert accuracy >= baseline - 0.02
    out = out.of("job_category_prediction")
    assert_same_rows(
        out.report_table("accuracy").read(), [(len(labelled_rows), accuracy, baseline)]
    )


def test_linkage_links_incomplete_rows_and_separates_people_with_same_name(
    spark, tmp_path
):
    # Salary is the ground-truth label for each fictional person; the linkage does not use it.
    rows = [
        make_appointment(0, "Doë", pay=1.0),
        make_appointment(
            1, "DOE ", age=41, hired="7/1/2005", pay=1.0, department="Law"
        ),
        make_appointment(2, "Doe", hired="on file", pay=1.0),
        make_appointment(3, None, pay=1.0),
        make_appointment(0, "Doe", age=63, pay=2.0, department="Music"),
        make_appointment(1, "Doe", age=None, pay=2.0, department="Music"),
        make_appointment(0, "Roe", hired="2001-01-01", pay=3.0),
        make_appointment(0, "Roe", hired="2002-02-02", pay=4.0, department="Law"),
        make_appointment(1, "Roe", hired=None, pay=4.0, department="Law"),
        make_appointment(2, "Roe", hired=None, pay=5.0, department="Music"),
        make_appointment(0, "Poe", age=None, hired="2003-03-03", pay=6.0),
        make_appointment(1, "Poe", age=None, hired=None, pay=6.0),
        make_appointment(0, None, None, hired=None, pay=7.0),
        make_appointment(0, None, None, hired=None, pay=8.0),
    ]
    input_dir = write_inputs(tmp_path, salary_roster=rows, salary_workbooks=[])
    linked_rows = records(linkage.staff_record_linkage(spark, input_dir))
    assert len(linked_rows) == len(rows)
    assert (
        len(group_rows(linked_rows, "person_id"))
        == len(group_rows(linked_rows, "person_id", "annual_salary"))
        == 8
    )
    assert Counter(row["link"] for row in linked_rows) == {
        "identified": 6,
        "completed": 5,
        "unresolved": 3,
    }


def test_linkage_has_high_precision_and_recall_with_masked_fields(spark, sql, tmp_path):
    complete_rows_query = "FROM salary_roster WHERE COLUMNS(*) IS NOT NULL ORDER BY ALL"
    rows = [
        list(row)
        for row in tuples(sql(complete_rows_query))
        if plain.parse_hire_date(row[5])
    ]
    rng = random.Random(0)
    for row in rows:
        row[9] = str((*row[1:4], plain.parse_hire_date(row[5]))).lower()
        if rng.random() < 0.1:
            row[rng.randint(1, 5)] = None
    input_dir = write_inputs(tmp_path, salary_roster=rows, salary_workbooks=[])
    linked_rows = records(linkage.staff_record_linkage(spark, input_dir))

    def count_pairs(*keys):
        return sum(
            math.comb(len(group), 2)
            for group in group_rows(linked_rows, *keys).values()
        )

    true_positives = count_pairs("person_id", "working_title")
    assert true_positives >= 0.99 * count_pairs(
        "working_title"
    ) and true_positives >= 0.99 * count_pairs("person_id")
