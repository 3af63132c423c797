"""Pack tokenized documents into training sequences with little padding and few document splits.

    pieces = stored(tokenize_and_split(docs, vocabulary))
    sequences = build_sequences(pack_pieces(pieces))

Token ids are stored as binary, four little-endian bytes each, so training code can memory-map them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.llm.corpus import passthrough_columns, unique_column_name, sanitized_text
from chalkline.llm.numbering import count_rows_by_group, add_shuffled_row_number
from chalkline.llm.packing_plan import (
    MAX_PACKING_DEPTH,
    LENGTH_BINS,
    PackingPattern,
    plan_packing,
)
from chalkline.llm.texts import (
    sizes_to_offsets,
    limit_arrow_batch_size,
    run_indices_and_positions,
)
from chalkline.llm.tokens import Encoder, Vocabulary

CONTEXT_LENGTH = 4096
EOS_TOKEN_ID = 2
TOKEN_ID_BYTES = 4

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "n_ranks",
    "copies",
    "first_sequence",
    "first_offset",
]


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into pieces every ``window`` tokens.

    Returns only ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``. A null or empty text yields one piece containing only ``eos_id``.
    Duplicate rows and rows with a null id are processed like any other.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for chunk, ids, token_counts in encoder.encode(batch["text"]):
                ids = np.insert(ids, sizes_to_offsets(token_counts)[1:], eos_id)
                token_counts = token_counts + 1
                doc_idx, piece_idx = run_indices_and_positions(
                    -(-token_counts // window)
                )
                length = np.minimum(token_counts[doc_idx] - piece_idx * window, window)
                buffers = (sizes_to_offsets(length) * TOKEN_ID_BYTES).astype(
                    np.int32
                ), ids.astype("<u4")
                columns = {
                    "doc_id": batch["doc_id"][chunk].take(doc_idx),
                    "start": piece_idx * window,
                    "length": length,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(doc_idx), [None, *map(pa.py_buffer, buffers)]
                    ),
                }
                yield pa.record_batch(columns)
        encoder.release()

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text()).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    window: int = CONTEXT_LENGTH,
    max_depth: int = MAX_PACKING_DEPTH,
    bins: int = LENGTH_BINS,
) -> DataFrame:
    """Add each piece's ``sequence_id``, gapless from 0, and its ``offset`` in that sequence.

    The plan is computed from the length histogram, so its size is bounded by the window. It maps
    ranges of ranks within each length to slots, so pieces are placed by a broadcast range join and
    no task needs a whole sequence. Pieces with the same ``doc_id``, ``start`` and ``length`` get
    one slot each, in unspecified order. Empty input gives empty output. ``pieces`` is read three
    times, so persist it first.
    """
    histogram = count_rows_by_group(pieces, "length")
    if not all(length and 0 < length <= window for length in histogram):
        raise ValueError(f"every piece must hold 1 to {window} tokens")
    pieces = pieces.select(*passthrough_columns(pieces, ["sequence_id", "offset"]))
    rank_col = unique_column_name(pieces, "rank")
    placement_col = unique_column_name(pieces, "seat")
    plan = pieces.sparkSession.createDataFrame(
        _build_placement_table(plan_packing(histogram, window, max_depth, bins))
    )

    placement = F.col(placement_col)
    length = F.col("length")
    slot_idx = F.col(rank_col) - placement["first_rank"]
    assigned = add_shuffled_row_number(
        pieces, "length", histogram, ["doc_id", "start"], rank_col
    ).join(
        F.broadcast(plan.select(F.struct("*").alias(placement_col))),
        (length == placement["length"])
        & (slot_idx >= 0)
        & (slot_idx < placement["n_ranks"]),
    )
    sequence_id = placement["first_sequence"] + F.call_function(
        "div", slot_idx, placement["copies"]
    )
    offset = placement["first_offset"] + slot_idx % placement["copies"] * length
    return assigned.withColumns({"sequence_id": sequence_id, "offset": offset}).drop(
        rank_col, placement_col
    )


def build_sequences(
    packed: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, padded ``ids``, ``doc_ids`` and ``offsets``.

    A sequence is padded to ``window`` unless its length is a power of two. ``offsets`` gives the
    start position of each document in ``doc_ids``, for building an attention mask.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padding = F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, (padded_length * TOKEN_ID_BYTES).cast("int"), padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_placement_table(patterns: list[PackingPattern]) -> pa.Table:
    """Return one row per pattern and length, mapping a range of ranks to sequences and offsets."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.copies.items():
            n_ranks = copies * pattern.repeats
            placements.append(
                (length, next_rank[length], n_ranks, copies, sequence_id, offset)
            )
            next_rank[length] += n_ranks
            offset += length * copies
        sequence_id += pattern.repeats
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        _PLACEMENT_COLUMNS,
    )
