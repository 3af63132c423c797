"""Test token IDs against the tokenizer, packing plan invariants, and the packing round trip."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chalkline.llm import packing
from chalkline.llm.corpus import materialize_to_storage
from chalkline.llm.packing_plan import plan_packing, solve_repeat_counts
from chalkline.llm.tokens import Encoder, Vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.rows import create_df, group_rows, records


def ids_of(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


def count_tokens(pattern):
    return sum(length * copies for length, copies in pattern.copies.items())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("chalkline.llm.tokens._CHUNK_BYTES", 2_000)
    monkeypatch.setattr("chalkline.llm.tokens._REMEMBERED_BYTES", 10_000)
    rng = random.Random(3)
    vocabulary = Vocabulary.load(name)
    fragments = [
        *"aBΣİé1.'😀漢\u0301\u00a0\x85\x1c\x00\n\t\v\f\r    ",
        "'s",
        "<|endoftext|>",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(800)]
    actual = [
        text_ids.tolist()
        for _, ids, counts in Encoder(vocabulary).encode(pa.array(texts))
        for text_ids in np.split(ids, counts.cumsum()[:-1])
    ]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


class TestPlan:
    def test_least_squares_reaches_optimum(self):
        triples = itertools.combinations_with_replacement(range(25), 3)
        candidates = np.array([triple for triple in triples if sum(triple) == 24])
        target_counts = np.random.default_rng(4).integers(500, size=25) * 1.0
        weights = np.arange(25.0)
        repeats = solve_repeat_counts(candidates, target_counts, weights)
        matrix = np.array(
            [np.bincount(candidate, minlength=25) for candidate in candidates]
        )
        negative_gradient = matrix @ (weights * (target_counts - repeats @ matrix))
        assert repeats.min() >= 0 and negative_gradient.max() < 1e-4
        assert np.abs(negative_gradient[repeats > 0]).max() < 1e-4

    def test_finds_perfect_packing_missed_by_longest_first(self):
        patterns = plan_packing({4: 1000, 3: 2000}, window=10)
        assert patterns == [({4: 1, 3: 2}, 1000, False)]

    @settings(max_examples=60, deadline=None)
    @given(
        st.dictionaries(st.integers(1, 100), st.integers(1, 10**9)), st.integers(1, 40)
    )
    def test_every_piece_is_packed_exactly_once(self, histogram, bins):
        packed_counts = Counter()
        for pattern in plan_packing(histogram, 100, bins=bins):
            assert pattern.repeats > 0 and 0 < count_tokens(pattern) <= 100
            packed_counts.update(
                {length: n * pattern.repeats for length, n in pattern.copies.items()}
            )
        assert packed_counts == Counter(histogram)

    def test_plan_size_and_padding_stay_small_for_billions_of_pieces(self):
        lengths = (
            np.random.default_rng(5).lognormal(6.6, 0.9, 200_000).astype(int) % 4096 + 1
        )
        patterns = plan_packing(
            {length: n * 10**5 for length, n in Counter(lengths.tolist()).items()}, 4096
        )
        n_sequences = sum(pattern.repeats for pattern in patterns)
        assert len(patterns) < 10_000
        assert lengths.sum() * 10**5 / (4096 * n_sequences) > 0.99
        assert (
            sum(pattern.repeats for pattern in patterns if pattern.greedy)
            < n_sequences / 2
        )


def test_packing_round_trip_preserves_all_documents(
    spark, vocabulary, encode, many_blocks
):
    rows = [(i, generate_text(i, i * 7 % 900)) for i in range(300)] + EDGE_CASE_ROWS
    rows += [(9100 + n, "a " * n) for n in (4094, 4095, 4096)]
    pieces_df = materialize_to_storage(
        packing.tokenize_and_split(
            add_conflicting_columns(documents(spark, rows), "ids"), vocabulary
        )
    )
    packed_df = materialize_to_storage(
        packing.pack_pieces(
            add_conflicting_columns(pieces_df, "rank", "seat", "count", "offset")
        )
    )
    sequences = {
        row["sequence_id"]: row for row in records(packing.build_sequences(packed_df))
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual = Counter()
    for sequence_id, sequence_pieces in group_rows(
        packed_df.orderBy("offset"), "sequence_id"
    ).items():
        sequence, offset = sequences[sequence_id], 0
        assert sequence["doc_ids"] == [piece["doc_id"] for piece in sequence_pieces]
        for piece in sequence_pieces:
            assert (piece["offset"], piece["rank"], piece["count"]) == (
                offset,
                "mine",
                "mine",
            )
            offset += piece["length"]
            ids = tuple(ids_of(sequence)[piece["offset"] : offset])
            actual[piece["doc_id"], piece["start"], piece["doc_tokens"], ids] += 1
        assert offset == sequence["n_tokens"] <= 4096 and not any(
            ids_of(sequence)[offset:]
        )
    encoded_docs = [(row[0], [*encode(row[1]), 2]) for row in rows]
    assert actual == Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + 4096]))
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 4096)
    )
    assert len(sequences) <= 1.01 * sum(len(ids) for _, ids in encoded_docs) / 4096 + 1


def test_power_of_two_length_is_not_padded(spark):
    rows = [(n, 0, n, n, bytes(4 * n)) for n in (3, 4)]
    packed_df = create_df(
        spark, "sequence_id int, offset int, doc_id int, length int, ids binary", rows
    )
    sequences = records(
        packing.build_sequences(packed_df, window=8, pad_id=9).orderBy("sequence_id")
    )
    assert list(map(ids_of, sequences)) == [[0, 0, 0, 9, 9, 9, 9, 9], [0, 0, 0, 0]]
    with pytest.raises(ValueError, match="1 to 3 tokens"):
        packing.pack_pieces(packed_df, window=3)
