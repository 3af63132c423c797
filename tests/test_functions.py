"""Test the column functions on edge-case inputs."""

import itertools
from datetime import date, datetime
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from chalkline.functions import (
    dates,
    guards,
    numbers,
    randomness,
    statistics,
    tags,
    text,
)
from tests.support import plain
from tests.support.rows import create_df, tuples

JULY_FIRST = date(2005, 7, 1)
PARSER_CASES = {
    numbers.plain_integer: {
        "-07": -7,
        "+7": None,
        "7.0": None,
        "7\n": None,
        "9" * 19: None,
    },
    numbers.plain_number: {
        "-1.50": -1.5,
        "1.": None,
        ".5": None,
        "1e3": None,
        "NaN": None,
    },
    numbers.scientific_number: {
        "+1.5e+02": 150.0,
        ".5": 0.5,
        "1d": None,
        "Infinity": None,
    },
    numbers.money: {
        "$12,500": 12500.0,
        "$0": 0.0,
        "$-2": -2.0,
        "-$2": None,
        "$$1": None,
    },
    numbers.integer_code: {
        "01001": 1001,
        "1001.0": 1001,
        "1.00": None,
        "-1": None,
        "٧": None,
    },
    dates.iso_date: {
        "2020-02-29": date(2020, 2, 29),
        "2021-02-29": None,
        "2021-1-05": None,
    },
    dates.iso_timestamp: {
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2021-03-14": None,
    },
    dates.parse_date: {
        "2005-07-01": JULY_FIRST,
        "2005-07-01 23:59:59": JULY_FIRST,
        "7/1/2005": JULY_FIRST,
        "07/01/2005": JULY_FIRST,
        "jUL 01, 2005": JULY_FIRST,
        "Feb 30, 2005": None,
        "7/1/05": None,
        "2005-07-01 25:00:00": None,
    },
    text.folded: {
        " Côte-d'IVOIRE, ": "cote d ivoire",
        "Ame\u0301lie": "amelie",
        "東京": "東京",
    },
    text.percent_encoded: {
        name: quote(name, safe="") for name in ["../a b", "é*~+%7E=:"]
    },
}


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in tuples(df.select(function(F.col("x"))))]


@pytest.mark.parametrize(
    "function", PARSER_CASES, ids=lambda function: function.__name__
)
def test_parsers_handle_edge_cases(spark, function):
    cases = PARSER_CASES[function] | {None: None}
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_iso_date_matches_reference_parser_on_mutated_inputs(spark):
    candidates = {"2020-10-10", "0001-01-01"}
    for _ in range(2):
        edits = itertools.product(candidates, range(10), ["", *"01- T+\n\0"])
        candidates |= {
            value[:index] + char + value[index + 1 :] for value, index, char in edits
        }
    assert apply_column_function(spark, dates.iso_date, candidates) == [
        plain.parse_iso_date(value) for value in candidates
    ]


def test_serial_to_date_truncates_time_and_returns_null_out_of_range(spark):
    serials = [0.0, 38534.9, -0.5, 2958465.9, 2958466.0, 1e300, float("nan")]
    parsed_dates = apply_column_function(
        spark,
        lambda x: dates.serial_to_date(x, F.lit(dates.SERIAL_DATE_EPOCH)),
        serials,
        "double",
    )
    assert parsed_dates == [
        date(1899, 12, 30),
        JULY_FIRST,
        date(1899, 12, 29),
        date.max,
        None,
        None,
        None,
    ]


def test_regex_match_extract_and_split(spark):
    titles = ["GDP for the Isles", "Real GDP for X", "GDP (old) for X", "GDP"]
    matches = apply_column_function(
        spark, lambda x: text.starts_with_pattern(x, "GNP|GDP", unless="old"), titles
    )
    assert matches == [True, False, False, True]
    extracted = apply_column_function(
        spark, lambda x: text.extract_pattern(x, r"for (the )?(\w+)$", 2), titles
    )
    assert extracted == ["Isles", "X", "X", None]
    parts = apply_column_function(
        spark, lambda x: F.array(text.split_to_columns(x, " for (the )?", "ab")), titles
    )
    assert (parts[0], parts[3]) == (["GDP", "Isles"], ["GDP", None])


def test_extracts_labels_from_paths(spark):
    paths = ["x/alder_canopy.dbf", "a.b/st. johns_canopy.dbf", "plain"]
    labels = apply_column_function(
        spark, lambda x: text.label_from_path(x, "_canopy"), paths
    )
    assert labels == ["alder", "st. johns", "plain"]


@pytest.mark.parametrize(("wanted", "excluded"), [(["a", "b"], ["x"]), ("a;b", "x;")])
def test_has_tags_checks_required_and_excluded_tags(spark, wanted, excluded):
    tag_lists = [["b", None, "a", "a"], ["a"], ["a", "b", "x"], ["A", "b"], [], None]
    matches = apply_column_function(
        spark, lambda x: tags.has_tags(x, wanted, excluded), tag_lists, "array<string>"
    )
    assert matches == [True] + [False] * 5


def test_strict_parsing_raises_on_malformed_values_but_allows_missing(spark):
    def parse_strict(column):
        cleaned = text.nullify_sentinels(column, ".")
        return guards.parsed_or_raise(
            cleaned, numbers.plain_number(cleaned), "a number"
        )

    assert apply_column_function(spark, parse_strict, ["1.5", ".", None]) == [
        1.5,
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="expected a number, found: n.a."):
        apply_column_function(spark, parse_strict, ["n.a."])


def test_slope_and_correlation_are_null_for_constant_predictor(spark):
    df = create_df(
        spark, "x double, y double", [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (7.0, None)]
    )
    x, y = F.col("x"), F.col("y")
    stats_df = df.agg(
        statistics.slope(x, y), statistics.correlation(x, y), statistics.slope(y, x)
    )
    assert tuples(stats_df) == [(None, None, 0.0)]


def test_random_values_match_expected_distribution_and_vary_by_seed(spark):
    samples_df = spark.range(100_000).select(
        randomness.random_fraction(1, "id").alias("a"),
        randomness.random_fraction(2, "id").alias("b"),
        randomness.random_poisson(1, "id").alias("count"),
    )
    a, b, count = np.array(tuples(samples_df)).T
    assert np.abs(np.sort(a) - np.linspace(0, 1, len(a))).max() < 0.01
    assert abs(np.corrcoef(a, b)[0, 1]) < 0.02
    assert (count.mean(), count.var()) == pytest.approx((1, 1), abs=0.03)
