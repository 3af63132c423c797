"""Test SimHash fingerprints and clusters against a brute-force, pure-Python reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from chalkline.llm import hamming
from chalkline.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.rows import assert_same_rows, create_df, group_rows, records


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_groups(fingerprints, max_distance):
    unvisited, groups = set(fingerprints), set()
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            group += neighbors
        groups.add(frozenset(group))
    return groups


def flip_random_bits(rng, fingerprint, n_bits, among=64):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(among), n_bits))


@pytest.fixture(scope="module")
def corpus():
    rng, texts = random.Random(6), []
    for seed in range(25):
        words = generate_text(seed, 400).split()
        for _ in range(seed % 6 + 1):
            texts.append(" ".join(words))
            words[rng.randrange(400)] = "edited"
    texts += [
        texts[0].upper(),
        texts[0].replace(" ", "\n\t"),
        "one",
        "one two",
        "a b c d",
        "É",
        "é",
    ]
    texts += [texts[3]] * 60
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, texts[0]),
        *[(None, generate_text("no id", 80))] * 2,
    ]


@pytest.fixture(scope="module")
def components(corpus):
    """Return the expected connected components as lists of (doc_id, fingerprint) pairs."""
    rows = [(row[0], reference_fingerprint(row[1])) for row in corpus]
    groups = reference_groups([fingerprint for _, fingerprint in rows], 4)
    assert any(len(group) > 2 for group in groups)
    return [[row for row in rows if row[1] in group] for group in groups]


def min_doc_id(members):
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


def test_components_match_brute_force_reference(spark, corpus, components):
    result_df = find_near_duplicates(
        add_conflicting_columns(documents(spark, corpus), "fingerprint", "key")
    )
    expected = [
        (i, f"{bits:016x}", min_doc_id(members))
        for members in components
        for i, bits in members
    ]
    assert_same_rows(result_df, expected)


def test_deduplication_keeps_one_row_per_component(spark, corpus, components):
    docs_df = add_conflicting_columns(
        documents(spark, corpus), "fingerprint", "key", "leader"
    )
    deduplicated = drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns
    deduplicated = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in records(deduplicated)
    ]
    assert len(deduplicated) == len(components)
    for members in components:
        assert [row[0] for row in deduplicated if row in members] == [
            min_doc_id(members)
        ]


@pytest.mark.parametrize(
    "max_distance, tile_size, n_blocks", [(4, 12, None), (3, 40, 6)]
)
def test_clustering_matches_reference_with_skewed_buckets(
    spark, configure, max_distance, tile_size, n_blocks
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    rng = random.Random(7)
    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(200):
        chain.append(flip_random_bits(rng, chain[-1], max_distance + (step % 20 == 0)))
    fingerprints = {
        flip_random_bits(rng, center, rng.randint(2, 7), among=40) for _ in range(1200)
    }
    fingerprints |= {*chain, 0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))}
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )

    df = create_df(spark, "fingerprint bigint", zip(signed_fingerprints))
    rows_by_group = group_rows(
        hamming.cluster_fingerprints(df, max_distance, tile_size, n_blocks), "group"
    )
    groups = {
        frozenset(row["fingerprint"] % 2**64 for row in members)
        for members in rows_by_group.values()
    }
    assert groups == {
        group
        for group in reference_groups(fingerprints, max_distance)
        if len(group) > 1
    }


def test_pivot_filter_prunes_unrelated_pairs_without_false_negatives():
    rng = random.Random(8)
    fingerprints = [rng.getrandbits(64) for _ in range(500)]
    fingerprints += [
        flip_random_bits(rng, fingerprint, 4) for fingerprint in fingerprints
    ]
    pivot_distances = hamming.compute_pivot_distances(np.array(fingerprints, np.uint64))
    left, right = hamming.filter_candidate_pairs(
        pivot_distances, *np.triu_indices(1000, 1), 4
    )
    assert list(zip(left, right)) == [(i, i + 500) for i in range(500)]
