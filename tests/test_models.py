"""Tests for model fitting on degenerate data and data too large for a direct solve."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chalkline.models.bootstrap import bootstrap_means
from chalkline.models.categories import predict_category
from chalkline.models.clusters import k_means
from chalkline.models.logistic import fit_logistic
from chalkline.models.two_way import fit_two_way
from tests.support.rows import assert_same_rows, create_df, tuples


def predict_probabilities(spark, rows):
    df = create_df(spark, "x double, successes int, trials int", rows)
    model = fit_logistic(
        df, [F.col("x"), F.log("trials")], F.col("successes"), F.col("trials")
    )
    return [p for (p,) in tuples(df.select(model.probability()))]


def test_logistic_fit_tolerates_constant_feature(spark):
    rows = [(0.0, 1, 1000), (0.0, 3, 1000), (1.0, 999, 1000)]
    assert predict_probabilities(spark, rows) == pytest.approx([0.002, 0.002, 0.999])


@pytest.mark.parametrize("successes", [(0, 0, 0), (10, 10, 10), (0, 0, 10), (0, 4, 10)])
def test_logistic_fit_predicts_null_for_separated_outcomes(spark, successes):
    rows = [(float(x), count, 10) for x, count in enumerate(successes)]
    assert predict_probabilities(spark, rows) == [None] * 3


@pytest.mark.parametrize("direct", [100, 0], ids=["directly", "iteratively"])
def test_two_way_fit_handles_disconnected_design(spark, direct):
    rng = np.random.default_rng(0)
    pairs = [(a, b) for a in range(9) for b in range(3) if (a + b) % 4] + [
        (9, 3),
        (10, 3),
        (10, 4),
    ]
    cells = [(a, b, int(rng.integers(1, 500)), rng.normal(10)) for a, b in pairs]
    a, b, n, y = map(np.array, zip(*cells))
    design = np.hstack([np.eye(11)[a], np.eye(5)[b]])
    sqrt_weights = np.sqrt(n)
    fitted = (
        design @ np.linalg.lstsq(design * sqrt_weights[:, None], y * sqrt_weights)[0]
    )
    result_df = fit_two_way(
        create_df(spark, "a int, b int, n int, y double", cells),
        ("a", "b"),
        "n",
        "y",
        direct,
    )
    assert_same_rows(result_df, [(*cell, value) for cell, value in zip(cells, fitted)])


@pytest.mark.parametrize("n_distinct", [1, 2, 3])
def test_k_means_finds_one_cluster_per_distinct_point_despite_duplicates(
    spark, n_distinct
):
    points = [0.1] * 60 + [5.0, 9.0][: n_distinct - 1]
    df = create_df(spark, "id int, x double", enumerate(points))
    result_df = k_means(df, "id", ["x"], k=3, along="x").drop("id").distinct()
    assert_same_rows(
        result_df, [(x, cluster, 0.0) for cluster, x in enumerate(sorted(set(points)))]
    )


def test_bootstrap_means_are_independent_of_partitioning(spark):
    def compute_means(num_partitions):
        counts_df = spark.range(0, 50, 1, num_partitions).withColumn(
            "n", F.col("id") % 3 + 1
        )
        return bootstrap_means(counts_df, [], "id", "n", n_resamples=20, seed=3)

    assert_same_rows(compute_means(1), compute_means(6))


def test_unseen_title_is_classified_by_its_tokens(spark):
    schema = "title string, category string"
    train_rows = [("head clerk", "office")] * 3 + [
        ("nurse", "clinic"),
        ("head nurse", "clinic"),
        ("x", None),
    ]
    test_rows = [
        ("night nurse", "office"),
        ("head nurse", None),
        ("x", None),
        (None, "clinic"),
    ]
    title = F.col("title")
    predictions_df = predict_category(
        create_df(spark, schema, train_rows),
        create_df(spark, schema, test_rows),
        "category",
        title,
        F.split(title, " "),
    )
    assert_same_rows(
        predictions_df.select("title", "predicted", "baseline"),
        [
            ("night nurse", "clinic", "office"),
            ("head nurse", "clinic", "clinic"),
            ("x", "office", "office"),
            (None, "office", "office"),
        ],
    )
