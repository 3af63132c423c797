"""Test that incremental token totals match a full recount despite batch replays and failures."""

import pytest

from chalkline.errors import DataQualityError, OutputError
from chalkline.llm.token_ledger import TokenLedger, count_tokens
from tests.llm.support import EDGE_CASE_ROWS, documents, filled, add_conflicting_columns
from tests.support.rows import assert_same_rows, create_df

CHANGE_SCHEMA = "change string, doc_id bigint, source string, lang string, tokenizer string, n_tokens int"
FIRST_BATCH = [
    ("insert", 1, "web", "en", "v1", 10),
    ("insert", 1, "web", "en", "v2", 12),
    ("insert", 2, "web", "en", "v1", 20),
    ("insert", 2, "web", "en", "v1", 20),
    ("insert", 2, "web", "en", "v2", 25),
    ("insert", 3, "books", "de", "v1", 300),
    ("insert", 4, None, None, None, None),
    ("insert", None, None, None, None, 7),
]
TOTALS_AFTER_FIRST_BATCH = [
    ("web", "en", "v1", 3, 50),
    ("web", "en", "v2", 2, 37),
    ("books", "de", "v1", 1, 300),
    (None, None, None, 2, 7),
]


@pytest.fixture
def ledger(spark, tmp_path):
    """Return a factory that reopens the same ledger on each call to simulate a job restart."""
    return lambda: TokenLedger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def batch(spark):
    return lambda rows: add_conflicting_columns(
        create_df(spark, CHANGE_SCHEMA, rows), "n_docs", "part", "id"
    )


def test_token_counts_match_tokenizer(spark, vocabulary, encode):
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "n_tokens", "tokenizer"
    )
    expected = [
        (doc_id, source, lang, vocabulary.version, len(encode(text)))
        for doc_id, text, lang, source, _ in map(filled, EDGE_CASE_ROWS)
    ]
    assert_same_rows(count_tokens(docs_df, vocabulary), expected)


def test_deletes_and_revisions_retract_committed_counts(ledger, batch):
    assert ledger().commit(0, batch(FIRST_BATCH))
    second_batch = [
        *[("delete", 1, None, None, None, None)] * 2,
        ("revise", 2, "web", "en", "v1", 21),
        ("revise", 3, "web", "en", "v1", 280),
        ("revise", 4, None, None, None, 1),
        ("revise", 5, "news", "fr", "v1", 5),
        ("delete", 99, "web", "en", "v1", 1000),
        ("delete", None, None, None, None, 7),
    ]
    assert ledger().commit(5, batch(second_batch))
    other_totals = [
        ("web", "en", "v2", 1, 25),
        ("news", "fr", "v1", 1, 5),
        (None, None, None, 2, 8),
    ]
    assert_same_rows(ledger().totals(), [("web", "en", "v1", 2, 301), *other_totals])

    ledger().compact()
    assert not ledger().commit(0, batch(FIRST_BATCH)) and not ledger().commit(
        5, batch(second_batch)
    )
    late_batch = [
        ("delete", 3, None, None, "v1", None),
        ("delete", 1, None, None, "v1", None),
    ]
    assert ledger().commit(1, batch(late_batch))
    assert_same_rows(ledger().totals(), [("web", "en", "v1", 1, 21), *other_totals])
    assert [batch_id for batch_id in range(7) if ledger().has_batch(batch_id)] == [
        0,
        1,
        5,
    ]


def test_batch_commits_exactly_once_after_crash_or_concurrent_write(
    ledger, batch, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("chalkline.storage.Location.add_file", simulate_crash)
        ledger().commit(0, batch(FIRST_BATCH))
    concurrent_writer = ledger()
    assert concurrent_writer.totals().isEmpty() and ledger().commit(
        0, batch(FIRST_BATCH)
    )
    with pytest.raises(OutputError):
        concurrent_writer.commit(0, batch(FIRST_BATCH))
    assert_same_rows(ledger().totals(), TOTALS_AFTER_FIRST_BATCH)


def test_commits_empty_batch_and_rejects_unknown_change_type(ledger, batch):
    assert ledger().commit(0, batch([])) and ledger().totals().isEmpty()
    with pytest.raises(DataQualityError):
        ledger().commit(1, batch([*FIRST_BATCH, (None, 8, "web", "en", "v1", 1)]))
    assert ledger().has_batch(0) and not ledger().has_batch(1)
