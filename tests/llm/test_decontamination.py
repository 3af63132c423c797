"""Test that verbatim and reparameterised benchmark items are flagged and near misses are not."""

import pytest

from chalkline.llm.decontamination import detect_contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    find_python_operators,
    add_conflicting_columns,
)
from tests.support.rows import create_df, group_rows, records

QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to school and {b} walks {y} {u} to the market. "
    "If {c} walks {z} {u} again, how much farther than {d} is that in total?"
)


def make_question(a="Tom", b="Ann", x="3", y="5", unit="miles", c=None, d=None, z=None):
    return QUESTION_TEMPLATE.format(
        a=a, b=b, c=c or a, d=d or b, x=x, y=y, z=z or x, u=unit
    )


PASSAGE = generate_text("item", 40)
BENCHMARK_ITEMS = [
    (1, make_question()),
    (1, make_question()),
    (2, PASSAGE),
    (3, "Name the largest moon orbiting Saturn"),
    (4, "12 14 17 21 26 32 39 47 56 66 77"),
    (None, generate_text("unnamed item", 20)),
    (5, None),
    (6, ""),
    (7, "the"),
]
CASES = {
    "as it is": (make_question(), [1], False),
    "in capitals": (make_question().upper(), [1], False),
    "in lower case": (make_question().lower(), [1], False),
    "with other spacing": (make_question().replace(" ", " |\n"), [1], False),
    "with other numbers": (make_question(x="1,250.5", y="twelve"), [1], True),
    "with all slots changed": (
        make_question("Zorb Quill", "Иван", "7", "9", "km", "Zorb"),
        [1],
        True,
    ),
    "with a name that changes midway": (
        make_question("Kai", "Lu", "7", "9", "km", c="Ove"),
        [],
        False,
    ),
    "with two people made one": (
        make_question("Kai", "Kai", "7", "9", "km"),
        [],
        False,
    ),
    "with a number that changes midway": (
        make_question("Kai", "Lu", "7", "9", z="8"),
        [],
        False,
    ),
    "twice, filled differently": (
        f"{make_question('Kai', x='8')} {make_question('Lu', x='9')}",
        [1],
        True,
    ),
    "a long part": (" ".join(PASSAGE.split()[10:23]), [2], False),
    "a short part": (" ".join(PASSAGE.split()[10:22]), [], False),
    "with a word put in": (PASSAGE.replace(PASSAGE.split()[20], "put in"), [2], False),
    "two items": (f"{PASSAGE}. {make_question()}", [1, 2], False),
    "an item under the window": ("Name the largest moon orbiting Jupiter", [3], True),
    "the same numbers": ("12, 14, 17, 21, 26, 32, 39, 47, 56, 66, 77", [4], False),
    "other numbers alone": ("1 2 3 4 5 6 7 8 9 10 11 12 13 14", [], False),
    "an item without id": (generate_text("unnamed item", 20), [None], False),
}
ROWS = [
    (doc_id, f"{generate_text(doc_id, 30)}. {text} {generate_text(-doc_id - 1, 30)}")
    for doc_id, (text, _, _) in enumerate(CASES.values())
]
CONTAMINATED_EDGE_CASE_ROWS = [
    (None, PASSAGE),
    (9005, PASSAGE),
    (9100, make_question().title()),
    *[(9101, f"{generate_text('before', 60_000)} {PASSAGE}")] * 2,
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


@pytest.fixture(scope="module")
def judged(spark, benchmark):
    docs = documents(spark, ROWS + EDGE_CASE_ROWS + CONTAMINATED_EDGE_CASE_ROWS)
    result_df = detect_contamination(
        add_conflicting_columns(docs, "doc", "leak", "key", "words", "Coverage"),
        benchmark,
    )
    assert not find_python_operators(result_df)
    return records(result_df)


@pytest.mark.parametrize("number, case", list(enumerate(CASES)))
def test_detects_expected_benchmark_items(judged, number, case):
    (row,), (_, item_ids, reparameterised) = (
        group_rows(judged, "doc_id")[number],
        CASES[case],
    )
    assert (row["item_ids"], row["reparameterised"]) == (item_ids, reparameterised)
    assert row["contaminated"] == bool(item_ids) == (0 < row["coverage"] <= 1)


def test_edge_case_rows_are_flagged_independently(judged):
    edge_case_results = [row for row in judged if row["doc_id"] not in range(len(ROWS))]
    assert len(edge_case_results) == len(EDGE_CASE_ROWS + CONTAMINATED_EDGE_CASE_ROWS)
    for row in edge_case_results:
        assert row["contaminated"] == (
            (row["doc_id"], row["text"]) in CONTAMINATED_EDGE_CASE_ROWS
        )
        assert row["doc"] == row["leak"] == row["key"] == row["odd.name"] == "mine"


def test_results_match_without_broadcast_joins(
    spark, benchmark, configure, monkeypatch
):
    monkeypatch.setattr("chalkline.runtime.BROADCAST_ROW_LIMIT", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = detect_contamination(documents(spark, ROWS), benchmark).orderBy(
        "doc_id"
    )
    assert [row["item_ids"] for row in records(result_df)] == [
        case[1] for case in CASES.values()
    ]


def test_empty_benchmark_flags_no_documents(spark, benchmark):
    results = records(detect_contamination(documents(spark, ROWS), benchmark.limit(0)))
    assert [row["contaminated"] for row in results] == [False] * len(ROWS)
