"""Test the GRU's gradients against finite differences and its predictions on unseen texts."""

import numpy as np
import pytest

from chalkline.llm.gru import PAD, BidirectionalGRU
from chalkline.llm.language import fit_language_model, identify_language, label_spans
from chalkline.llm.queries import predicted_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.rows import group_rows, records, tuples


@pytest.fixture
def network():
    rng = np.random.default_rng(11)
    return BidirectionalGRU(
        *(3.0 * weights.astype(float) for weights in BidirectionalGRU.random(3, 2, rng))
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_per_lang = {"en": 400, "de": 30, "ru": 30}
    rows = [
        (i, generate_text(i, 60, lang), lang)
        for lang, n_docs in docs_per_lang.items()
        for i in range(n_docs)
    ]
    rows += [(1, "123 456", "digits"), (2, generate_text(0, 9), None), *EDGE_CASE_ROWS]
    return fit_language_model(documents(spark, rows), max_examples=150, steps=80)


def test_gradients_match_finite_differences(network):
    symbols = np.array([[1, 2], [2, 3], [3, 1], [1, PAD], [2, PAD]])
    classes = np.array([0, 1])

    def compute_loss():
        return -np.log(
            network.label(symbols)[classes, :, [0, 1]].T[symbols != PAD]
        ).mean()

    for weights, gradient in zip(network, network.gradients(symbols, classes)):
        assert gradient.any()
        for index in np.ndindex(*np.minimum(weights.shape, 4)):
            weights[index] += 1e-5
            loss_plus = compute_loss()
            weights[index] -= 2e-5
            loss_minus = compute_loss()
            weights[index] += 1e-5
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-5, abs=1e-8
            )


def test_prediction_uses_bidirectional_context_and_ignores_padding(network):
    def predict_second_position(*symbols):
        return network.label(np.array(symbols)[:, None])[0, 1, 0]

    assert (
        len(
            {
                predict_second_position(1, 2, 3),
                predict_second_position(9, 2, 3),
                predict_second_position(1, 2, 9),
            }
        )
        == 3
    )
    assert predict_second_position(1, 2, 3, PAD, PAD) == pytest.approx(
        predict_second_position(1, 2, 3), abs=1e-12
    )


def test_identifies_unseen_documents_from_full_text(spark, model):
    rows = [
        (i, generate_text(f"new {i}", 20, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows.append(
        (100, f"{generate_text(1, 2_000)} {generate_text(1, 20_000, 'de')}", "de")
    )
    rows.append((101, "12 + 34 = 46!", None))
    docs = add_conflicting_columns(
        documents(spark, rows + EDGE_CASE_ROWS[:9]), "shares", "Score"
    )
    predictions = records(identify_language(docs, model))
    assert model.languages == ["de", "en", "ru"] and len(predictions) == len(rows) + 9
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert (
                row["lang_pred"] == row["lang"]
                and 0.5 < row["score"] <= 1
                and row["accepted"]
            )
        else:
            assert (row["lang_pred"], row["score"], row["accepted"]) == (
                "und",
                0,
                False,
            )
        assert row["shares"] == "mine"


def test_mixed_language_text_has_spans_and_low_score(spark, model):
    text_by_lang = {lang: generate_text(2, 100, lang) for lang in SYLLABLES}
    docs = documents(
        spark,
        [
            (0, None),
            (1, "".join(text_by_lang.values())),
            (2, ""),
            (3, text_by_lang["ru"]),
        ],
    )
    rows_by_id = group_rows(
        label_spans(identify_language(docs, model, min_score=0.6), model), "doc_id"
    )
    assert (
        not rows_by_id[1][0]["accepted"]
        and rows_by_id[0][0]["spans"] == rows_by_id[2][0]["spans"] == []
    )
    assert rows_by_id[3][0]["spans"][0]["start"] == 0
    predicted_labels = [
        span["lang"]
        for span in rows_by_id[1][0]["spans"]
        for _ in range(span["start"], span["stop"])
    ]
    expected_labels = [
        lang for lang, text in text_by_lang.items() for _ in text.encode()
    ]
    assert np.mean(np.array(predicted_labels) == expected_labels) > 0.9


def test_accuracy_on_held_out_documents(spark, stored_dir):
    docs = spark.read.parquet(f"{stored_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = records(
        predicted_languages(spark, stored_dir).filter("held_out").join(docs, "doc_id")
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] and row["accepted"] for row in rows])
        > 0.98
    )


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained_model = fit_language_model(documents(spark, []))
    result_df = identify_language(
        documents(spark, [(1, "word"), (2, "7")]), untrained_model
    )
    assert tuples(result_df.select("lang_pred", "accepted")) == [
        ("und", True),
        ("und", False),
    ]
