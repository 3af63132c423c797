"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.corpus import row_key, unique_column_name
from chalkline.llm.hamming import FINGERPRINT_BITS, cluster_fingerprints
from chalkline.llm.texts import (
    sizes_to_offsets,
    apply_text_udf,
    run_indices_and_positions,
    split_words,
    to_utf8_buffer,
)
from chalkline.operators.joins import enrich
from chalkline.runtime import materialize, materialize_and_broadcast_if_small

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the ``bigint`` fingerprint of ``text``: the bits set in over half its shingle hashes.

    ASCII letters are lowercased, and words are delimited by ASCII whitespace. A shingle is
    ``shingle_words`` consecutive words joined by spaces, or all words of a shorter text, and is
    hashed with XXH64. Every occurrence of a shingle counts. Text with no words has fingerprint 0.
    """
    return apply_text_udf(
        functools.partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and each
    connected component is identified by its smallest id. Null and empty texts share a fingerprint
    and therefore a component. ``component_id`` is null only if every id in the component is null.
    Duplicate rows are preserved, and empty input returns empty output.
    """
    return _with_representatives(docs, shingle_words, max_distance).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per component, keeping all columns of the row with the smallest id.

    Null ids sort last, and ties are broken by text hash. If both match, an arbitrary row is kept.
    Texts are shuffled only if the set of keys to drop is too large to broadcast.
    """
    key_col = unique_column_name(docs, "key")
    duplicates = _with_representatives(docs, shingle_words, max_distance).filter(
        "has_copies"
    )
    is_representative = F.bool_or(F.col("key") == F.col("leader")).alias("leads")
    key_counts = duplicates.groupBy("key").agg(
        is_representative, F.count("*").alias("n")
    )
    duplicate_keys = materialize(key_counts.filter(~F.col("leads") | (F.col("n") > 1)))

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        keys = materialize_and_broadcast_if_small(
            keys.select(F.struct("key.*").alias(key_col))
        )
        return docs.join(keys, row_key() == F.col(key_col), how)

    unique_docs = filter_by_keys(duplicate_keys, "left_anti")
    repeated_representatives = duplicate_keys.filter("leads")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(repeated_representatives, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and component representative (``leader``)."""
    fingerprints = docs.select(
        row_key().alias("key"), simhash(shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    # Collapse exact duplicates to one row, with partial aggregation before the shuffle.
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    aggregates = [F.min(sort_key).alias("first"), F.count("*").alias("n")]
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(*aggregates))

    clustered = enrich(
        distinct, cluster_fingerprints(distinct, max_distance), "fingerprint"
    )
    duplicates = clustered.filter(F.col("group").isNotNull() | (F.col("n") > 1))
    duplicates = duplicates.withColumn("group", F.coalesce("group", "fingerprint"))
    representatives = duplicates.groupBy("group").agg(
        F.min("first")["key"].alias("leader")
    )
    representative_lookup = enrich(
        duplicates, representatives, "group", hot_keys=True
    ).select("fingerprint", "leader")
    return enrich(
        fingerprints, representative_lookup, "fingerprint", hot_keys=True
    ).withColumns(
        {
            "has_copies": F.col("leader").isNotNull(),
            "leader": F.coalesce("leader", "key"),
        }
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_text_idx = split_words(pc.ascii_lower(texts.cast(pa.string())))
    # Append a space to every word so that each shingle is a contiguous slice of the buffer.
    buffer, offsets = to_utf8_buffer(pc.binary_join_element_wise(words, "", " "))
    n_words = np.bincount(word_text_idx, minlength=len(texts))
    width = np.clip(n_words, 1, shingle_words)
    n_shingles = n_words - width + 1
    text_idx, position = run_indices_and_positions(n_shingles)
    first_word = sizes_to_offsets(n_words)[text_idx] + position
    slices = map(
        slice,
        memoryview(offsets[first_word]),
        memoryview(offsets[first_word + width[text_idx]] - 1),
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(buffer.__getitem__, slices),
        itertools.repeat(HASH_SEED),
    )
    hashes = np.fromiter(hashes, np.uint64, len(first_word))

    has_words = n_shingles > 0
    starts = sizes_to_offsets(n_shingles)[:-1][has_words]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(FINGERPRINT_BITS, dtype=np.uint64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[has_words] |= (2 * bit_counts > n_shingles[has_words]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))
