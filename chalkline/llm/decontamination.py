"""Detect benchmark questions in documents, even when their numbers, names or units were changed.

Both sides are converted to templates, and their token windows are joined on a hash key. Windows
with the same document-to-question offset form a run. A run counts as a match if it fills the
question's slots consistently: equal values in the question are equal in the document, and distinct
names stay distinct. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.corpus import row_key, unique_column_name
from chalkline.llm.templates import NAME, slots, with_template, with_windows
from chalkline.runtime import (
    add_columns_with_pushdown_barrier,
    materialize,
    materialize_and_broadcast_if_small,
)

WINDOW_TOKENS = 8
MIN_ITEM_TOKENS = 4
MIN_MATCHED_TOKENS = 13
MIN_COVERAGE = 0.7


def detect_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = WINDOW_TOKENS,
    min_tokens: int = MIN_MATCHED_TOKENS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``contaminated``, the leaked ``item_ids``, max ``coverage`` and ``reparameterised``.

    An item has leaked if consistent runs and verbatim windows cover at least ``min_tokens`` of its
    tokens or a ``min_coverage`` fraction of them. ``reparameterised`` is true if any slot differs.
    Items shorter than the window must match in full; items that are null or under four tokens never
    match. Null text is never flagged, and an empty benchmark flags nothing. Duplicate rows get the
    same result, rows sharing an ID are evaluated independently, and a null ``item_id`` is reported.

    The benchmark's window keys are broadcast if small enough, in which case only the hits are
    shuffled. Slots are extracted in a second pass over just the documents with a hit.
    """
    index_df = materialize(_build_benchmark_index(benchmark_df, window_size))
    widths = [width for (width,) in index_df.select("width").distinct().collect()] or [
        window_size
    ]
    templates_df = with_template(docs_df, F.col("text"), row_key().alias("doc"))
    windows_df = with_windows(
        templates_df.withColumn("width", F.explode(F.lit(widths)))
    )
    index_keys_df = materialize_and_broadcast_if_small(
        index_df.select("key").distinct()
    )
    hits_df = materialize(
        windows_df.select("doc", "start", "key").join(index_keys_df, "key")
    )

    matched = F.col("matched")
    coverage = F.col("matched") / F.col("reading.n_tokens")
    match_counts_df = _count_matched_tokens(
        hits_df.distinct().join(index_df, "key"),
        _extract_candidate_slots(docs_df, hits_df),
    )
    leak_summary = F.struct(
        F.sort_array(F.collect_set(F.struct("reading.item_id")))["item_id"].alias(
            "item_ids"
        ),
        F.max(coverage).alias("coverage"),
        F.bool_or("altered").alias("altered"),
    )
    leaks_df = match_counts_df.filter(
        (matched >= min_tokens) | (coverage >= min_coverage)
    )
    doc_col = unique_column_name(docs_df, "doc")
    leak_col = unique_column_name(docs_df, "leak")
    leaks_df = materialize_and_broadcast_if_small(
        leaks_df.groupBy("doc").agg(leak_summary).toDF(doc_col, leak_col)
    )
    output_cols = {
        "contaminated": F.col(leak_col).isNotNull(),
        "item_ids": F.coalesce(F.col(leak_col)["item_ids"], F.array()),
        "coverage": F.zeroifnull(F.col(leak_col)["coverage"]),
        "reparameterised": F.coalesce(F.col(leak_col)["altered"], F.lit(False)),
    }
    return (
        docs_df.join(leaks_df, row_key() == F.col(doc_col), "left")
        .withColumns(output_cols)
        .drop(doc_col, leak_col)
    )


def _build_benchmark_index(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    """Index the windows of each item variant (``reading``): ``key``, ``item_start`` and ``slots``.

    Each item is indexed both as written and lowercased, because names cannot be detected in a copy
    that is all lowercase or all uppercase.
    """
    case_variants = F.explode(F.array("text", F.lower("text"))).alias("text")
    variants_df = benchmark_df.select("item_id", case_variants).distinct()
    items_df = with_template(
        variants_df, F.col("text"), "item_id", F.xxhash64("text").alias("digest")
    )
    n_tokens = F.size("kinds")
    start = F.col("item_start")
    width = F.col("width")
    items_df = add_columns_with_pushdown_barrier(
        items_df, width=F.least(n_tokens, F.lit(window_size)), slots=slots()
    )
    windows_df = with_windows(items_df.filter(n_tokens >= MIN_ITEM_TOKENS)).select(
        F.struct("item_id", "digest", n_tokens.alias("n_tokens")).alias("reading"),
        F.col("start").alias("item_start"),
        "width",
        "slots",
        "key",
    )
    window_slots = F.filter(
        "slots", lambda slot: slot["place"].between(start, start + width - 1)
    )
    return windows_df.withColumn("slots", window_slots)


def _extract_candidate_slots(docs_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Return ``doc``, ``place`` and ``filling`` for every slot in the documents with a hit."""
    candidates_df = docs_df.select(row_key().alias("doc"), "text")
    candidates_df = candidates_df.join(
        materialize_and_broadcast_if_small(hits_df.select("doc").distinct()),
        "doc",
        "left_semi",
    )
    slots_df = with_template(candidates_df, F.col("text"), "doc").select(
        "doc", F.inline(slots())
    )
    return slots_df.select("doc", "place", F.col("value").alias("filling")).distinct()


def _count_matched_tokens(hits_df: DataFrame, doc_slots_df: DataFrame) -> DataFrame:
    """Count ``matched`` item tokens and flag ``altered`` slots per ``doc`` and ``reading``."""
    offset = F.col("start") - F.col("item_start")
    aligned_df = (
        hits_df.withColumn("slot", F.explode_outer("slots"))
        .withColumns({"offset": offset, "place": offset + F.col("slot.place")})
        .join(doc_slots_df, ["doc", "place"], "left")
    )
    # Names match if they share any word ("Tom" matches "Uncle Tom"); otherwise use the first word.
    is_changed = ~F.arrays_overlap("slot.value", "filling")
    item_value = F.col("slot.value")[0]
    doc_value = F.when(is_changed, F.col("filling")[0]).otherwise(item_value)
    pair = F.struct("slot.kind", item_value.alias("value"), doc_value.alias("filling"))
    # These sets are bounded: a run has at most one window and one slot per item token.
    runs_df = aligned_df.groupBy("doc", "reading", "width", "offset").agg(
        F.collect_set("item_start").alias("starts"),
        F.collect_set(F.when(is_changed, F.col("item_start"))).alias("changed_starts"),
        F.collect_set(pair).alias("pairs"),
    )
    is_consistent = _is_consistent_mapping(F.col("pairs"))
    verbatim_starts = F.array_except("starts", "changed_starts")
    matched_windows_df = runs_df.select(
        "doc",
        "reading",
        "width",
        (is_consistent & (F.size("changed_starts") > 0)).alias("altered"),
        F.explode(
            F.when(is_consistent, F.col("starts")).otherwise(verbatim_starts)
        ).alias("first"),
    )
    window_end = F.col("first") + F.col("width") - 1
    tokens_df = matched_windows_df.withColumn(
        "token", F.explode(F.sequence("first", window_end))
    )
    return tokens_df.groupBy("doc", "reading").agg(
        F.size(F.collect_set("token")).alias("matched"),
        F.bool_or("altered").alias("altered"),
    )


def _is_consistent_mapping(pairs: Column) -> Column:
    """Return whether each item value maps to one document value, and names map one-to-one."""

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    item_values = F.transform(pairs, lambda pair: pair.dropFields("filling"))
    name_pairs = F.filter(pairs, lambda pair: pair["kind"] == NAME)
    return all_distinct(item_values) & all_distinct(name_pairs["filling"])
