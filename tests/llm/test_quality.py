"""Test signal counts against plain Python, sketches against exact quantiles, and filter results."""

import math
import random
import re
from collections import Counter

import pytest

from chalkline.llm import quality, sketches
from chalkline.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.rows import assert_same_rows, create_df, group_rows, records

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def run_quality_filter(docs):
    signals_df = materialize(quality.add_signals(docs))
    thresholds_df = materialize(
        quality.fit_thresholds(quality.sketch_signals(signals_df))
    )
    return records(quality.apply_thresholds(signals_df, thresholds_df)), records(
        thresholds_df
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é#",
        "<😀>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\v",
        "\u00a0",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(90)))) for i in range(600)
    ] + EDGE_CASE_ROWS
    counts_df = quality.add_signals(documents(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(counts_df, [(row[0], *reference_counts(row[1])) for row in rows])


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    rng = random.Random(2)
    values = sorted([0.0] * 400 + [rng.lognormvariate(0, 4) for _ in range(2600)])
    data = [("all", rng.randrange(7), value) for value in [*values, None]]
    data = create_df(spark, "key string, part int, value double", data)
    partial_sketches_df = sketches.build_sketches(data, ["key", "part"], "value")
    merged_df = sketches.merge_sketches(partial_sketches_df, ["key"])
    assert_same_rows(merged_df, sketches.build_sketches(data, ["key"], "value"))
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    (estimates,) = records(sketches.estimate_quantiles(merged_df, ["key"], quantiles))
    assert estimates["n"] == len(values)
    for name, quantile in quantiles.items():
        assert estimates[name] == pytest.approx(
            values[math.ceil(quantile * len(values)) - 1], rel=0.0101
        )


def test_thresholds_are_fitted_per_group(spark):
    def generate_symbol_heavy_text(seed):
        return generate_text(seed, 80).replace(" ", "## ")

    baseline_rows = [(i, generate_text(i, 80), "en", "web") for i in range(300)]
    baseline_rows += [
        (1000 + i, generate_symbol_heavy_text(i), "en", "code") for i in range(100)
    ]
    baseline_rows += [(2000 + i, generate_text(i, 80), None, None) for i in range(100)]
    baseline_rows += [
        (3000 + i, generate_text(i, 80), "en", f"small {i}") for i in range(50)
    ]
    cases = {
        (5000, generate_symbol_heavy_text("same"), "en", "web"): [
            "word_length",
            "symbols",
        ],
        (5001, generate_symbol_heavy_text("same"), "en", "code"): [],
        (5002, generate_symbol_heavy_text("same"), None, None): [
            "word_length",
            "symbols",
        ],
        (5003, generate_text("loud", 80).upper(), "en", "small 0"): ["capitals"],
        (5004, generate_text("loud", 80).upper(), "rare", "web"): ["capitals"],
        (5005, generate_text("menu", 80) + "\nhome" * 9, "en", "web"): [
            "duplicate_lines"
        ],
    }
    boundary_rows = [
        (6000, generate_text(0, 49)),
        (6001, generate_text(0, 50)),
        (6002, "buy it now " * 40),
    ]
    rows = [*baseline_rows, *cases, *boundary_rows, *EDGE_CASE_ROWS]
    results, thresholds = run_quality_filter(
        add_conflicting_columns(documents(spark, rows), "group", "limits", "KEPT")
    )

    rows_by_id = group_rows(results, "doc_id")
    assert len(results) == len(rows) and {row["group"] for row in results} == {"mine"}
    assert all(rows_by_id[row[0]][0]["kept"] for row in baseline_rows)
    for (doc_id, *_), failed_rules in cases.items():
        assert (
            rows_by_id[doc_id][0]["failed_rules"],
            rows_by_id[doc_id][0]["kept"],
        ) == (failed_rules, not failed_rules)
    for row in results:
        n_words, *_, n_repeated = reference_counts(row["text"])
        assert row["base_failed"] == (n_words < 50 or 2 * n_repeated > n_words)
        assert row["kept"] == (not row["base_failed"] and not row["failed_rules"])
    basis_by_group = {(row["lang"], row["source"]): row["basis"] for row in thresholds}
    groups = ("en", "code"), (None, None), ("en", "small 0"), ("rare", "web")
    assert [basis_by_group[group] for group in groups] == [
        "group",
        "group",
        "language",
        "corpus",
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_quality_filter(documents(spark, [])) == ([], [])
