"""Helpers for processing Arrow text arrays within a task, in chunks of bounded size."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.corpus import sanitized_text

CHUNK_BYTES = 2**20
BATCH_BYTES = 4 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 4 MB, unless the session already sets a limit.

    Spark's default is tuned for narrow rows, and the executor and its Python worker hold several
    off-heap copies of each batch. A single text larger than the limit is still sent whole.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def chunk_ranges(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each at most ``chunk_bytes`` plus its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries.tolist(), len(texts)])
    )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply a vectorized function, returning one value per text, to the ``text`` column."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_ranges(texts)])

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, result_type)(sanitized_text())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words in order, with each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes, and each text's start offset plus the final end offset."""
    single_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    return pc.binary_join(single_list, b"")[0].as_py(), sizes_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices_and_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the run sizes."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]
