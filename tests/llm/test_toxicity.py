"""Test held-out accuracy on synthetic texts in which only certain word pairs are toxic."""

import itertools
import random

import numpy as np
import pytest

from chalkline.llm.factorization import FactorizationMachine, fit_factorization_machine
from chalkline.llm.queries import toxicity_scores
from chalkline.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.rows import create_df, group_rows, records

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Each adjective is toxic when paired with one fictional group and benign with the other.
TOXIC_PAIRS = {("slimy", "gnomes"), ("rusty", "elves")}


def test_score_sums_linear_weights_and_pairwise_interactions():
    rng = np.random.default_rng(9)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=6), rng.normal(size=(6, 3))
    )
    term_indices = [0, 2, 3, 5]
    interaction_sum = sum(
        a @ b for a, b in itertools.combinations(model.factors[term_indices], 2)
    )
    expected = 1 / (
        1 + np.exp(-(0.3 + model.weights[term_indices].sum() + interaction_sum))
    )
    assert model.probability(np.isin([range(6)], term_indices) * 1.0) == pytest.approx(
        [expected]
    )


def test_dropout_makes_cooccurring_terms_individually_predictive():
    labels = (np.arange(600) % 6 == 0).astype(np.float32)
    # Three terms occur in every toxic text and nowhere else; ten occur in all texts.
    features = np.hstack([np.outer(labels, np.ones(3)), np.ones((600, 10))]).astype(
        np.uint8
    )
    single_term_features = np.hstack([np.eye(3), np.ones((3, 10))])
    evidence = np.full(13, 100.0)

    def score_single_terms(**kwargs):
        return fit_factorization_machine(
            features, labels, evidence, 2, 300, 1, **kwargs
        ).probability(single_term_features)

    assert score_single_terms().min() > 0.5 > score_single_terms(dropout=0).min()


def test_learns_interactions_that_linear_model_cannot(spark):
    rng = random.Random(10)
    pairs = [
        (rng.choice(["slimy", "rusty"]), rng.choice(["gnomes", "elves"]))
        for _ in range(900)
    ]
    rows = [
        (i, f"{generate_text(i, 15)} {a}, {generate_text(-i, 15)} {b}")
        for i, (a, b) in enumerate(pairs)
    ]
    rows.append((900, f"SLIMY {'filler ' * 200_000} gnomes"))
    true_labels = [int(pair in TOXIC_PAIRS) for pair in pairs] + [1]
    docs_df = add_conflicting_columns(
        documents(spark, rows + EDGE_CASE_ROWS), "toxic", "score", "terms"
    )
    edge_case_labels = [
        (None, 1),
        (3, None),
        (77_777, 1),
        (9001, 0),
        (9005, 0),
        (9005, 0),
    ]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [*enumerate(true_labels[:600]), *edge_case_labels]
    )

    def compute_held_out_accuracy(predictions):
        return np.mean(
            [predictions[i][0]["predicted"] == true_labels[i] for i in range(600, 901)]
        )

    scored_rows = records(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df))
    )
    linear_scores_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels_df, max_examples=500, rank=0)
    )
    rows_by_id = group_rows(scored_rows, "doc_id")
    assert (
        compute_held_out_accuracy(rows_by_id) > 0.95
        and rows_by_id[900][0]["predicted"] == 1
    )
    assert compute_held_out_accuracy(group_rows(linear_scores_df, "doc_id")) < 0.8
    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS)
    assert rows_by_id[9001][0]["score"] == rows_by_id[9002][0]["score"]
    for row in scored_rows:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        assert row["toxic"] == row["terms"] == "mine"


def test_held_out_accuracy_and_auc_on_stored_tables(spark, stored_dir):
    labels_df = spark.read.parquet(f"{stored_dir}/labels.parquet")
    rows = records(
        toxicity_scores(spark, stored_dir).filter("held_out").join(labels_df, "doc_id")
    )
    scores, labels = (
        np.array([row[column] for row in rows]) for column in ("score", "toxic")
    )
    assert np.mean((scores >= 0.5) == labels) > max(0.9, 1 - labels.mean())
    assert np.mean(scores[labels == 1][:, None] > scores[labels == 0]) > 0.85


def test_untrained_model_predicts_non_toxic_and_handles_empty_input(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:3])
    model = fit_toxicity_model(docs_df, create_df(spark, LABEL_SCHEMA, []))
    scores = [row["score"] for row in records(score_toxicity(docs_df, model))]
    assert scores == pytest.approx([1 / 3] * 3)
    assert score_toxicity(documents(spark, []), model).collect() == []
