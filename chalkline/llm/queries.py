"""Queries that run the operators with production settings on the full tables in a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm import language, packing, quality, sharding, toxicity
from chalkline.llm.corpus import in_fold, read_table
from chalkline.llm.decontamination import detect_contamination
from chalkline.llm.simhash import find_near_duplicates
from chalkline.llm.surrogates import replace_entities
from chalkline.llm.tokens import Vocabulary
from chalkline.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from chalkline.runtime import materialize

log = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.chalkline.surrogates.secret"
LANGUAGE_FOLDS, LANGUAGE_TEST_FOLD = 4, 2
TOXICITY_FOLDS, TOXICITY_TEST_FOLD = 5, 0
N_SHARDS = 40
RECORD_HEADER_BYTES = 16
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return detect_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and whether it meets its language and source thresholds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", "text"
    )
    signals = materialize(quality.add_signals(docs).drop("text"))
    thresholds = quality.fit_thresholds(quality.sketch_signals(signals))
    return quality.apply_thresholds(signals, thresholds).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    )
    return packing.pack_pieces(materialize(with_checksum(pieces).drop("ids")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` fold."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(TOXICITY_FOLDS, TOXICITY_TEST_FOLD)
    model = toxicity.fit_toxicity_model(docs, labels.filter(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the ``held_out`` fold."""
    held_out = in_fold(LANGUAGE_FOLDS, LANGUAGE_TEST_FOLD).alias("held_out")
    predictions = with_language(read_table(spark, data_dir, "documents"))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "accepted")


def url_verdicts(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None
) -> DataFrame:
    """Return whether each page's URL is allowed. ``labels`` defaults to table ``url_labels``."""
    if labels is None:
        labels = read_table(spark, data_dir, "url_labels")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, fit_url_model(labels), URL_RULES).drop("url")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    docs = read_table(spark, data_dir, "documents")
    sharded = sharding.assign_shards(
        docs, "doc_id", sharding.equal_shard_weights(N_SHARDS), ["text"]
    )
    content = F.coalesce("text", F.lit(""))
    scaled_out_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.equal_shard_weights(N_SHARDS + 1)
    )
    return sharded.select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard.alias("grown_shard"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, and the number of replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_entities(docs, get_surrogate_secret(spark))


def with_language(docs: DataFrame) -> DataFrame:
    """Train a language identifier on three of the four folds and apply it to all documents."""
    train_docs = docs.filter(~in_fold(LANGUAGE_FOLDS, LANGUAGE_TEST_FOLD))
    return language.identify_language(docs, language.fit_language_model(train_docs))


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that readers can verify each piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def get_surrogate_secret(spark: SparkSession) -> str:
    """Read the secret from the session config. The public fallback key is for testing only."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set: anyone can test guesses at these surrogates",
            SECRET_CONFIG_KEY,
        )
    return secret or "public trial key"
