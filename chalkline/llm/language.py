"""Language identification with a recurrent network that labels every byte of a text.

A text is split into consecutive windows, each processed in both directions, and the probabilities
are averaged over all positions. A bilingual document therefore gets a share of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.randomness import DEFAULT_SEED, random_bits, random_fraction
from chalkline.llm.adam import minimize
from chalkline.llm.corpus import unique_column_name, sanitized_text, with_struct_fields
from chalkline.llm.gru import PAD, BidirectionalGRU
from chalkline.llm.texts import (
    sizes_to_offsets,
    apply_text_udf,
    run_indices_and_positions,
    to_utf8_buffer,
)

UNDETERMINED = "und"
MIN_SCORE = 0.4
MAX_EXAMPLES = 8_000
MAX_LANGUAGES = 256
EXCERPT_CHARS = 512
WINDOW_BYTES = 64

_WINDOWS_PER_STEP = 64
_WINDOWS_PER_BATCH = 1024
_SPANS = "array<struct<start: bigint, stop: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language label of each of its output classes."""

    languages: list[str]
    network: BidirectionalGRU

    def shares(self, texts: pa.Array) -> pa.ListArray:
        """Return each language's probability per text, averaged over the text's bytes."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_idx, _, probabilities in self._label(texts):
            np.add.at(sums, text_idx, probabilities.sum(axis=1, dtype=np.float64).T)
        shares = sums / sums.sum(axis=1, keepdims=True).clip(1e-9)
        return pa.FixedSizeListArray.from_arrays(
            shares.ravel(), len(self.languages)
        ).cast(pa.list_(pa.float64()))

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's contiguous byte ranges with the same predicted language."""
        labels = [
            probabilities.argmax(axis=0).T[mask]
            for _, mask, probabilities in self._label(texts)
        ]
        labels = np.concatenate([np.empty(0, int), *labels])
        offsets = to_utf8_buffer(texts)[1]
        bounds = np.union1d(offsets, np.flatnonzero(np.diff(labels)) + 1)
        text_starts = offsets[np.searchsorted(offsets, bounds[:-1], side="right") - 1]
        fields = (
            bounds[:-1] - text_starts,
            bounds[1:] - text_starts,
            pa.array(self.languages).take(labels[bounds[:-1]]),
        )
        spans = pa.StructArray.from_arrays(fields, ["start", "stop", "lang"])
        return pa.ListArray.from_arrays(
            np.searchsorted(bounds, offsets).astype(np.int32), spans
        )

    def _label(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, non-padding mask and probabilities for each batch of windows."""
        data, offsets = to_utf8_buffer(texts)
        text_indices, window_indices = run_indices_and_positions(
            -(-np.diff(offsets) // WINDOW_BYTES)
        )
        for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            text_idx, window_idx = (
                indices[start : start + _WINDOWS_PER_BATCH]
                for indices in (text_indices, window_indices)
            )
            byte_ids = _extract_byte_windows(
                data,
                offsets[text_idx] + window_idx * WINDOW_BYTES,
                offsets[text_idx + 1],
            )
            yield text_idx, byte_ids.T != PAD, self.network.label(byte_ids)


def fit_language_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_units: int = 12,
    steps: int = 250,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples at most ``max_examples`` rows, stratified evenly over up to 256 languages, and takes a
    512-character excerpt from each at a random offset. Increase ``n_units`` and ``steps`` for many
    languages. With no examples, the model predicts only ``und``.
    """
    examples = examples.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    lang_counts = examples.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    lang_counts = dict(lang_counts.limit(min(MAX_LANGUAGES, max_examples)).collect())
    sample = (
        _sample_excerpts(examples, lang_counts, max_examples, seed)
        if lang_counts
        else []
    )
    rng = np.random.default_rng(seed)
    if not len(sample):
        return LanguageModel([UNDETERMINED], BidirectionalGRU.random(n_units, 1, rng))

    languages, class_sizes = np.unique(sample["lang"].to_numpy(), return_counts=True)
    data, offsets = to_utf8_buffer(sample["excerpt"].combine_chunks())
    network = BidirectionalGRU.random(n_units, len(languages), rng)

    def compute_gradients() -> BidirectionalGRU:
        labels = rng.integers(len(languages), size=_WINDOWS_PER_STEP)
        excerpt_idx = sizes_to_offsets(class_sizes)[labels] + rng.integers(
            class_sizes[labels]
        )
        start = rng.integers(offsets[excerpt_idx], offsets[excerpt_idx + 1])
        # Truncate about half of the windows so that the network also learns to handle short texts.
        end = np.minimum(
            offsets[excerpt_idx + 1],
            start + rng.integers(4, 2 * WINDOW_BYTES, len(start)),
        )
        return network.gradients(_extract_byte_windows(data, start, end), labels)

    minimize(network, compute_gradients, steps, rate=0.04)
    return LanguageModel(languages.tolist(), network)


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``lang_pred``, its mean probability ``score``, and an ``accepted`` flag.

    Reads only the text and needs no shuffle. A text that is null or has no letters is labelled
    ``und`` with score 0 and rejected. A text is also rejected if no language reaches ``min_score``.
    Ties go to the language that sorts first. Duplicate rows get the same prediction, and empty
    input gives empty output.
    """
    shares_col = unique_column_name(docs, "shares")
    scored = with_struct_fields(
        docs, F.struct(apply_text_udf(model.shares, "array<double>").alias(shares_col))
    )
    top_score = F.array_max(shares_col)
    language = F.lit(model.languages)[F.array_position(shares_col, top_score) - 1]
    prediction_cols = {
        "lang_pred": F.when(_has_letter(), language).otherwise(UNDETERMINED),
        "score": F.when(_has_letter(), F.round(top_score, 4)).otherwise(0.0),
        "accepted": _has_letter() & (top_score >= min_score),
    }
    return scored.withColumns(prediction_cols).drop(shares_col)


def label_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans``: ordered UTF-8 byte ranges covering the text, each with its language."""
    return docs.withColumn("spans", apply_text_udf(model.spans, _SPANS))


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _sample_excerpts(
    examples: DataFrame, lang_counts: dict[str, int], limit: int, seed: int
) -> pa.Table:
    """Sample excerpts, sorted by language. Duplicate texts hash alike and yield one excerpt."""
    lang_count = F.create_map(
        *[F.lit(item) for pair in lang_counts.items() for item in pair]
    )[F.col("lang")]
    # Approximate rank of the row in a random ordering of its language's rows.
    rank = random_fraction(seed, "text") * lang_count
    n_starts = F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))
    start = F.pmod(random_bits(seed + 1, "text"), n_starts).cast("int") + 1
    excerpt = F.substring(sanitized_text(), start, EXCERPT_CHARS)
    sample = examples.filter(rank <= limit / len(lang_counts))
    sample = sample.select(
        "lang", excerpt.alias("excerpt"), rank.alias("rank")
    ).distinct()
    sample = sample.orderBy("rank", "lang", "excerpt").limit(limit).toArrow()
    return sample.sort_by([("lang", "ascending"), ("rank", "ascending")])


def _extract_byte_windows(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of bytes per start offset, padded from the corresponding end offset."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends,
        np.frombuffer(data, np.uint8).take(positions, mode="clip"),
        PAD,
    )
