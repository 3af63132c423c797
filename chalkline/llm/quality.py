"""Quality rules with adaptive thresholds per language and source.

German words are longer than English ones and symbols are common on programming sites, so a single
global threshold does not work. A document fails if it is an interquartile range (IQR) outlier for
its language and source. Unlike a percentile cutoff, this drops nothing from a clean group.

    signals = materialize(add_signals(docs))
    results = apply_thresholds(signals, fit_thresholds(sketch_signals(signals)))
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.corpus import unique_column_name, with_struct_fields
from chalkline.llm.sketches import build_sketches, merge_sketches, estimate_quantiles
from chalkline.llm.texts import apply_text_udf, split_words
from chalkline.operators.joins import enrich, look_up
from chalkline.runtime import materialize, materialize_and_broadcast_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP_SIZE = 100
IQR_MULTIPLIER = 4.0

_SYMBOL = "[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_REPEAT_WINDOW = 3
_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_SIGNAL_COLUMNS += ["n_lines", "n_capitals"]
_QUARTILES = {"q1": 0.25, "q3": 0.75}


class QualityRule(NamedTuple):
    """A rule that bounds the ratio ``count / total``.

    ``least_spread`` is the minimum IQR. It prevents a group in which nearly all documents have the
    same value from rejecting small deviations.
    """

    name: str
    count: str
    total: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.total)


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    QualityRule("symbols", "n_symbols", "word_chars", 0.01),
    QualityRule("capitals", "n_capitals", "word_chars", 0.03),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.09),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.08),
)


def add_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules. All are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and blank lines are not counted.

    - ``n_words``, ``word_chars`` (code points in words), ``n_capitals`` and ``n_lines``
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_dup_lines``: lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            _compute_signals, ", ".join(f"{name} bigint" for name in _SIGNAL_COLUMNS)
        ),
    )


def sketch_signals(
    signals: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule``, skipping blank documents.

    Sketches can be stored and unioned with those of later batches before fitting thresholds.
    """
    rule_values = [
        F.struct(F.lit(r.name).alias("rule"), r.value().alias("value")) for r in rules
    ]
    unpivoted = signals.select("lang", "source", F.inline(F.array(*rule_values)))
    return build_sketches(unpivoted, ["lang", "source", "rule"], "value")


def fit_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_group_size: int = MIN_GROUP_SIZE,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Fit ``low`` and ``high`` per group and rule, ``iqr_multiplier`` IQRs beyond the quartiles.

    A group smaller than ``min_group_size`` falls back to the merged sketches of its language, then
    to those of the corpus; ``basis`` records the level used. A null language or source is treated
    as a distinct value.
    """
    sketches = materialize(sketches.withColumn("language", F.struct("lang")))

    def estimate_quartiles(basis: str, *keys: str) -> DataFrame:
        quartiles = estimate_quantiles(merge_sketches(sketches, keys), keys, _QUARTILES)
        estimate = F.struct(F.lit(basis).alias("basis"), *_QUARTILES)
        has_enough_docs = F.col("n") >= (0 if basis == "corpus" else min_group_size)
        return quartiles.select(
            *keys, F.when(has_enough_docs, estimate).alias(f"of_{basis}")
        )

    estimates = estimate_quartiles("group", "language", "source", "rule")
    estimates = look_up(
        estimates,
        estimate_quartiles("language", "language", "rule"),
        "language",
        "rule",
    )
    estimates = estimates.join(
        F.broadcast(estimate_quartiles("corpus", "rule")), "rule"
    )

    def get_rule_setting(field: str) -> Column:
        pairs = [
            F.lit(item) for rule in rules for item in (rule.name, getattr(rule, field))
        ]
        return F.create_map(*pairs)[F.col("rule")]

    selected = F.coalesce("of_group", "of_language", "of_corpus")
    margin = iqr_multiplier * F.greatest(
        selected["q3"] - selected["q1"], get_rule_setting("least_spread")
    )
    return estimates.select(
        "language.lang",
        "source",
        "rule",
        selected["basis"].alias("basis"),
        F.when(get_rule_setting("two_sided"), selected["q1"] - margin).alias("low"),
        (selected["q3"] + margin).alias("high"),
    )


def apply_thresholds(
    signals: DataFrame,
    thresholds: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Join each document to its group's thresholds and add ``base_failed, failed_rules, kept``.

    ``base_failed`` flags documents that fail regardless of group: fewer than 50 words (including
    null and empty texts), or more than half of the words repeated. Thresholds are inclusive, and a
    group without thresholds passes every rule. Duplicate rows get the same result, and empty input
    returns empty output. The thresholds are broadcast only if their measured size is small;
    otherwise Spark splits the skewed join partitions of large groups.
    """
    group_col = unique_column_name(signals, "group")
    limits_col = unique_column_name(signals, "limits")
    join_key = F.struct(F.col("lang").alias("lang"), F.col("source").alias("source"))
    limits_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    )
    group_limits = thresholds.groupBy(join_key.alias(group_col)).agg(
        limits_by_rule.alias(limits_col)
    )

    def flag_violation(rule: QualityRule) -> Column:
        bounds = F.col(limits_col)[rule.name]
        return F.when(
            (rule.value() < bounds["low"]) | (rule.value() > bounds["high"]), rule.name
        )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    failed_rules = F.array_compact(F.array(*map(flag_violation, rules)))
    is_valid = ~base_failed & (F.size(failed_rules) == 0)
    joined = enrich(
        signals.withColumn(group_col, join_key),
        materialize_and_broadcast_if_small(group_limits),
        group_col,
        hot_keys=True,
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": is_valid,
        "failed_rules": failed_rules,
    }
    return joined.withColumns(result_cols).drop(group_col, limits_col)


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    def count_per_text(
        text_idx: np.ndarray, weights: pa.Array | np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts))

    words, word_text_idx = split_words(texts)
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.match_substring_regex(lines.flatten(), _WORD_CHARACTER)
    line_text_idx = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    line_codes = _factorize_pairs(
        line_text_idx, _factorize(lines.flatten().filter(is_non_blank))
    )
    unique_line_idx = np.unique(line_codes, return_index=True)[1]
    counts = [
        count_per_text(word_text_idx),
        count_per_text(word_text_idx, pc.utf8_length(words)),
        pc.count_substring_regex(texts, _SYMBOL),
        count_per_text(line_text_idx) - count_per_text(line_text_idx[unique_line_idx]),
        count_per_text(
            word_text_idx, _repeated_window_mask(_factorize(words), word_text_idx)
        ),
        count_per_text(line_text_idx),
        pc.count_substring_regex(texts, r"\p{Lu}"),
    ]
    return pa.StructArray.from_arrays(
        [np.asarray(c).astype(np.int64) for c in counts], _SIGNAL_COLUMNS
    )


def _repeated_window_mask(word_codes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    last_offset = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(text_idx[:-last_offset] == text_idx[last_offset:])
    window_codes = text_idx[starts]
    # A window can only repeat if its prefix does, which prunes most candidates after a word or two.
    for offset in range(_REPEAT_WINDOW):
        window_codes = _factorize_pairs(window_codes, word_codes[starts + offset])
        is_repeated = np.bincount(window_codes)[window_codes] > 1
        starts = starts[is_repeated]
        window_codes = window_codes[is_repeated]
    mask = np.zeros(len(word_codes), bool)
    mask[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode the values, returning one small integer code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy()


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize(left.astype(np.int64) << 32 | right)
