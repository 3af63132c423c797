"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results
are written to shared storage as Parquet and read back, so losing an executor recomputes at most
part of one stage. Every stage except the last preserves its input columns.

Order matters: deduplication runs before the more expensive stages, decontamination runs before
PII replacement alters any text, and only the final text is tokenized. Every stage returns an empty
result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.corpus import read_table, materialize_to_storage
from chalkline.llm.decontamination import detect_contamination
from chalkline.llm.packing import tokenize_and_split, pack_pieces
from chalkline.llm.queries import get_surrogate_secret, with_checksum, with_language
from chalkline.llm.simhash import drop_near_duplicates
from chalkline.llm.surrogates import replace_entities
from chalkline.llm.tokens import Vocabulary


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in a trained language."""
    return with_language(_wrap_rows(docs, "lang")).filter("accepted").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    flagged_df = detect_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and update ``n_chars`` for changed texts. No rows are dropped."""
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        updated_row = updated_row.withField("n_chars", n_chars)
    replaced_df = replace_entities(_wrap_rows(docs), get_surrogate_secret(spark))
    return replaced_df.select(updated_row.alias("row")).select("row.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ``ids`` and positions in packed sequences.

    A null text yields a single end-of-sequence token.
    """
    return pack_pieces(
        materialize_to_storage(
            with_checksum(tokenize_and_split(docs, Vocabulary.load()))
        )
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_surrogates", replace_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's input columns plus a ``row`` struct holding the original record.

    Nesting the record prevents the operator's output columns from overwriting it.
    """
    return docs.select("doc_id", "text", *extra_columns, F.struct("*").alias("row"))
