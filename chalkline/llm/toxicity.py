"""Toxicity scoring with a factorization machine over hashed terms from the full text.

In addition to per-term weights, the model learns pairwise interactions that a linear model cannot
express, such as a disparaging word co-occurring with the mention of a group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.randomness import DEFAULT_SEED, random_bits
from chalkline.llm.corpus import sanitized_text, with_struct_fields
from chalkline.llm.factorization import FactorizationMachine, fit_factorization_machine
from chalkline.runtime import materialize

MAX_EXAMPLES = 16_000
MAX_TERMS = 2_048
STEM_LENGTH = 5
THRESHOLD = 0.5

_BATCH_ROWS = 512


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and its hashed ``terms``, in feature order."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, terms: pa.Array) -> pa.Array:
        """Return the toxicity probability for each list of hashed terms."""
        batches = (
            terms[i : i + _BATCH_ROWS] for i in range(0, len(terms) or 1, _BATCH_ROWS)
        )
        scores = [
            self.machine.probability(_term_presence_matrix(b, self.terms).astype(float))
            for b in batches
        ]
        return pa.array(np.concatenate(scores).round(9))


def hashed_terms() -> Column:
    """Return the hashes of each distinct lowercased word in the text and its five-letter stem.

    Stems let inflections and compounds of a word share parameters.
    """

    def hash_word_and_stem(word: Column) -> Column:
        return F.array(F.xxhash64(word), F.xxhash64(F.substring(word, 1, STEM_LENGTH)))

    words = F.array_distinct(
        F.regexp_extract_all(F.lower(sanitized_text()), F.lit(r"\p{L}+"), 0)
    )
    return F.flatten(F.transform(words, hash_word_and_stem))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    rank: int = 4,
    steps: int = 500,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Train on a sample of at most ``max_examples`` documents labelled by ``labels.toxic``.

    Up to ``max_terms`` terms are selected as features: those most associated with the label, plus
    the most frequent, which may matter only in interactions. Labels with nulls or no matching
    document are ignored, and conflicting labels resolve to toxic. With no labels, every text
    scores 1/3.
    """
    doc_labels = labels.select("doc_id", (F.col("toxic") > 0).alias("toxic")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = random_bits(seed, "doc_id")
    sampled = (
        doc_labels.join(docs, "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = materialize(texts.withColumn("text", F.array_distinct(hashed_terms())))
    examples = examples.withColumnRenamed("text", "terms")

    selected = _select_terms(examples, max_terms)
    terms, g_statistics = (np.asarray(selected[name]) for name in ("term", "evidence"))

    def pack_features(term_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, np.packbits(_term_presence_matrix(term_lists, terms), axis=1)),
            pa.binary(),
        )

    bits = F.arrow_udf(pack_features, "binary")("terms").alias("bits")
    table = examples.select("doc_id", "toxic", bits).toArrow().sort_by("doc_id")
    packed = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8)
    features = np.unpackbits(
        packed.reshape(len(table), -(-len(terms) // 8)), 1, len(terms)
    )
    targets = np.asarray(table["toxic"], np.float32)
    return ToxicityModel(
        terms,
        fit_factorization_machine(features, targets, g_statistics, rank, steps, seed),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1, and ``predicted``, which is 1 when the score is >= 0.5.

    Reads only the text and requires no shuffle. Null and empty texts have no terms and are scored
    by the bias alone. Duplicate rows get the same score, and empty input gives empty output.
    """

    def score_batch(terms: pa.Array) -> pa.Array:
        return model.score(terms)

    score = F.arrow_udf(score_batch, "double")(hashed_terms())
    scored = with_struct_fields(docs, F.struct(score.alias("score")))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _select_terms(examples: DataFrame, limit: int) -> pa.Table:
    """Return each selected ``term`` with its G statistic against the label as ``evidence``."""
    n_total, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    n, toxic = F.col("n"), F.col("toxic")

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            F.zeroifnull(k * F.log(F.try_divide(k, total)))
            for k in (positives, total - positives)
        )

    split_log_likelihood = log_likelihood(toxic, n) + log_likelihood(
        n_toxic - toxic, n_total - n
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_total))
    )
    counts = examples.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(
        F.count("*").alias("n"), F.count_if(toxic).alias("toxic")
    ).filter(n > 1)
    counts = counts.withColumn("evidence", g_statistic)
    top_terms = [
        counts.orderBy(F.desc(metric), "term").limit(limit // 2)
        for metric in ("evidence", "n")
    ]
    return top_terms[0].union(top_terms[1]).distinct().toArrow().sort_by("term")


def _term_presence_matrix(term_lists: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Build a boolean document-term matrix with one row per list and one column per term."""
    col_indices = pc.index_in(term_lists.flatten(), pa.array(terms, pa.int64()))
    row_indices = pc.list_parent_indices(term_lists).filter(col_indices.is_valid())
    matrix = np.zeros((len(term_lists), len(terms)), bool)
    matrix[row_indices.to_numpy(), col_indices.drop_null().to_numpy()] = True
    return matrix
