"""Deterministic random numbers derived only from a seed and a row key.

``rand(seed)`` depends on partitioning, so it can change with cluster size and task retries.
Hashing the key gives each row the same value regardless of where or how often it is computed.
"""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_FRACTION_BITS = 52
_SHUFFLE_ROUNDS = 32
# Odd multipliers with good bit mixing, taken from the MMIX and xorshift* generators.
_HASH_MULTIPLIERS = (6364136223846793005, 2685821657736338717)
# For a Poisson variable with mean 1, the tail probability beyond 17 is below double precision.
_POISSON_CDF = list(
    itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(17))
)


def random_bits(seed: int, *key_cols: Column | str) -> Column:
    """Return a ``bigint`` uniformly distributed over all 64-bit values."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *key_cols)


def random_fraction(seed: int, *key_cols: Column | str) -> Column:
    """Return a ``double`` uniformly distributed over the open interval (0, 1)."""
    high_bits = F.shiftrightunsigned(random_bits(seed, *key_cols), 64 - _FRACTION_BITS)
    return (high_bits + 0.5) / float(2**_FRACTION_BITS)


def random_index(size: int, seed: int, *key_cols: Column | str) -> Column:
    """Return a ``bigint`` uniformly distributed over 0 to ``size - 1``."""
    return F.pmod(random_bits(seed, *key_cols), F.lit(size))


def random_poisson(seed: int, *key_cols: Column | str) -> Column:
    """Return a Poisson count with mean 1, for use as a row's weight in a bootstrap resample."""
    fraction = random_fraction(seed, *key_cols)
    return sum((fraction > threshold).cast("int") for threshold in _POISSON_CDF)


def permute_index(index: Column, size: int, seed: int) -> Column:
    """Map ``index`` to its unique position in a seeded permutation of 0 to ``size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round randomly pairs up the
    positions and swaps a random half of the pairs, so rows are mapped independently with no sort.
    """
    rng = random.Random(seed)
    round_keys = [
        (rng.randrange(size), rng.getrandbits(63)) for _ in range(_SHUFFLE_ROUNDS)
    ]

    # Vectorized NumPy runs these rounds several times faster than Spark's higher-order functions.
    def shuffle(indexes: pa.Array) -> pa.Array:
        position = indexes.to_numpy().astype(np.int64)
        for pair_sum, hash_key in round_keys:
            partner = pair_sum - position
            partner += (partner >> 63) & size
            swap_hash = (np.maximum(position, partner) ^ hash_key) * _HASH_MULTIPLIERS[
                0
            ]
            swap_hash = (swap_hash ^ (swap_hash >> 32)) * _HASH_MULTIPLIERS[1]
            position ^= (position ^ partner) & (swap_hash >> 63)
        return pa.array(position)

    return F.arrow_udf(shuffle, "bigint")(index)
