"""Test that each stage drops or modifies the expected rows and passes the rest through."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from chalkline.llm.corpus import read_table, materialize_to_storage
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.rows import create_df, records

BENCHMARK_ITEM = generate_text("item", 25)
CLEAN_ROWS = [
    (i, generate_text(i, 300, lang), lang) for i, lang in enumerate(["en", "de"] * 15)
]
BAD_ROWS = [
    (100, "1234 5678 !!!"),
    (101, CLEAN_ROWS[0][1]),
    (102, f"{CLEAN_ROWS[2][1]} more"),
    (103, f"{generate_text('leak', 200)} {BENCHMARK_ITEM}"),
    (104, f"{generate_text('mail', 200)} 198.51.100.200 jo@example.org"),
]


@pytest.fixture
def folder(spark, tmp_path):
    def write_inputs(docs):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = create_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_inputs


def test_each_stage_produces_expected_rows(spark, folder, encode):
    conflicting_names = (
        "row",
        "score",
        "accepted",
        "key",
        "contaminated",
        "n_replaced",
        "length",
        "offset",
    )
    data_dir = folder(
        add_conflicting_columns(
            documents(spark, CLEAN_ROWS + BAD_ROWS + EDGE_CASE_ROWS[:9]),
            *conflicting_names,
        )
    )
    docs = read_table(spark, data_dir, "documents")
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_to_storage(stage(spark, docs, data_dir))
        results.append(records(docs))

    def get_extra_ids(rows):
        ids = sorted(-1 if row["doc_id"] is None else row["doc_id"] for row in rows)
        assert ids[: len(CLEAN_ROWS) + 1] == list(range(-1, len(CLEAN_ROWS)))
        return ids[len(CLEAN_ROWS) + 1 :]

    identified, deduplicated, decontaminated, pseudonymized, pieces = results
    assert get_extra_ids(identified) == [101, 102, 103, 104, 9004, 9005, 9005, 9005]
    assert get_extra_ids(deduplicated) == [103, 104, 9004, 9005, 9005]
    assert (
        get_extra_ids(decontaminated)
        == get_extra_ids(pseudonymized)
        == [104, 9004, 9005, 9005]
    )
    (changed,) = [row for row in pseudonymized if row not in decontaminated]
    assert changed["doc_id"] == 104 and changed["n_chars"] == len(changed["text"])
    assert "jo@example.org" not in changed["text"] and changed["score"] == "mine"

    expected = [
        (row["doc_id"], start, zlib.crc32(ids[start : start + 4096]))
        for row in pseudonymized
        for ids in [np.array([*encode(row["text"]), 2], "<u4")]
        for start in range(0, len(ids), 4096)
    ]
    actual = [(piece["doc_id"], piece["start"], piece["ids_crc32"]) for piece in pieces]
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_empty_input_returns_no_pieces(spark, folder):
    pieces_df = corpus_pipeline.run(spark, folder(documents(spark, [])))
    assert "sequence_id" in pieces_df.columns and pieces_df.collect() == []
