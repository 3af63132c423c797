"""Count-based category prediction. The model is a DataFrame, so vocabulary size is unbounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.joins import enrich, look_up
from chalkline.runtime import materialize, materialize_and_broadcast_if_small

# Pseudo-count added to each feature, distributed across categories according to their priors.
_SMOOTHING = 1.0


def predict_category(
    training: DataFrame, rows: DataFrame, category: str, name: Column, clues: Column
) -> DataFrame:
    """Add ``predicted`` to ``rows``, using only the ``category`` labels in ``training``.

    A ``name`` seen in training gets its most frequent category. Ties and unseen names are resolved
    by naive Bayes over ``clues``, an array of string features. Rows with no known features fall
    back to the majority class. ``baseline`` is the same prediction without ``clues``.
    """
    model_input = F.struct(
        name.alias("name"), F.array_distinct(F.array_compact(clues)).alias("clues")
    )
    label, n = F.col("label"), F.col("n")
    examples = materialize(
        training.filter(F.col(category).isNotNull())
        .groupBy(model_input.alias("case"), F.col(category).alias("label"))
        .agg(F.count("*").alias("n"))
    )
    label_counts = examples.groupBy("label").agg(F.sum(n).alias("n"))
    priors = materialize_and_broadcast_if_small(
        label_counts.select(label, (n / examples.agg(F.sum(n)).scalar()).alias("prior"))
    )

    # The name is joined like any other feature, but contributes to votes instead of the score.
    features = F.array_append(
        F.transform("case.clues", lambda feature: _feature_struct(feature, False)),
        _feature_struct(F.col("case.name"), True),
    )
    feature_counts = (
        examples.select(F.inline(features), label, n)
        .groupBy("text", "is_name", "label")
        .agg(F.sum(n).alias("n"))
    )
    inputs = rows.withColumn("case", model_input)
    input_features = inputs.select("case").distinct().select("case", F.inline(features))
    log_lift = F.when(
        ~F.col("is_name"), F.log1p(n / (_SMOOTHING * F.col("prior")))
    ).otherwise(0.0)
    scores = (
        look_up(
            input_features,
            look_up(feature_counts, priors, "label", hot_keys=True),
            "text",
            "is_name",
        )
        .groupBy("case", "label")
        .agg(
            F.max(F.when(F.col("is_name"), n).otherwise(0)).alias("votes"),
            F.round(F.log(F.max("prior")) + F.sum(log_lift), 9).alias("score"),
        )
    )
    votes = F.col("votes")
    predictions = scores.groupBy("case").agg(
        F.min_by(label, F.struct(-votes, -F.col("score"), label)).alias("predicted"),
        F.min_by(label, F.when(votes > 0, F.struct(-votes, label))).alias("baseline"),
    )
    majority_class = priors.agg(
        F.min_by(label, F.struct(-F.col("prior"), label))
    ).first()[0]
    prediction_cols = [
        F.coalesce(c, F.lit(majority_class)).alias(c) for c in ("predicted", "baseline")
    ]
    return enrich(inputs, predictions, "case", hot_keys=True).select(
        *rows.columns, *prediction_cols
    )


def _feature_struct(text: Column, is_name: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(is_name).alias("is_name"))
