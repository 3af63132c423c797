"""Reproducible sampling of an exact number of rows.

``candidates`` has one row per unique ``key``. The result has a ``sample_id`` from 0 to ``n - 1``,
followed by the candidate columns. Each draw depends on the seed and its ``sample_id``, but not on
the partitioning or on ``n``: increasing ``n`` adds draws without changing existing ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chalkline.errors import DataQualityError
from chalkline.functions.numbers import is_finite, integer_divide
from chalkline.functions.randomness import (
    permute_index,
    random_bits,
    random_fraction,
    random_index,
)
from chalkline.operators.aggregates import top_k_per_key
from chalkline.operators.ordering import add_row_numbers, add_running_total
from chalkline.runtime import (
    broadcast_if_small,
    broadcast_or_force_shuffle,
    add_columns_with_pushdown_barrier,
    materialize,
    get_task_count,
)

# Fractional weights are scaled to integers that sum to approximately this value.
_SCALED_WEIGHT_TOTAL = 2**52
_MAX_WEIGHT_RANGES = 1_000_000


def sample_with_replacement(
    candidates: DataFrame, key: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows uniformly with replacement; ``n`` may exceed the number of candidates."""
    numbered = add_row_numbers(candidates, key, "_ticket")
    n_candidates = _require_candidates(numbered.count(), min(n, 1))
    draws = _sample_offsets(candidates.sparkSession, n, n_candidates, seed)
    sampled = numbered.join(broadcast_if_small(draws, n), "_ticket")
    return sampled.select("sample_id", *candidates.columns)


def sample_without_replacement(
    candidates: DataFrame,
    key: Sequence[str],
    n: int,
    seed: int,
    weight: str | None = None,
) -> DataFrame:
    """Sample ``n`` distinct candidates, numbered in draw order; raise if there are too few.

    If ``weight`` is set, each draw is proportional to it among the remaining candidates. This is
    equivalent to sorting by exponential random variables with the weights as rates (Efraimidis
    and Spirakis, 2006).
    """
    sort_key = -F.log(random_fraction(seed, *key))
    if weight is not None:
        candidates, _, _ = _filter_positive_weights(candidates, weight)
        sort_key = sort_key / F.col(weight)
    ranked = add_row_numbers(candidates, [sort_key, *key], "sample_id")
    _require_candidates(ranked.count(), n)
    return ranked.filter(F.col("sample_id") < n).select(
        "sample_id", *candidates.columns
    )


def draw_weighted(
    candidates: DataFrame, key: Sequence[str], n: int, seed: int, weight: str
) -> DataFrame:
    """Sample ``n`` rows by ``weight`` with replacement; return no rows if no weight is positive."""
    return WeightedSampler(candidates, key, weight).draw_independently(n, seed)


def sample_from_counts(
    counts: DataFrame, key: Sequence[str], n: int, seed: int, count_col: str
) -> DataFrame:
    """Sample up to ``n`` units from a frequency table, uniformly and without replacement.

    This is equivalent to expanding the counts, ordering them randomly and taking the first ``n``
    rows, but the cost depends on ``n`` rather than on the number of units. A smaller sample is a
    prefix of a larger one.
    """
    integer_counts = counts.withColumn(count_col, F.col(count_col).cast("bigint"))
    return WeightedSampler(integer_counts, key, count_col).draw_distinct(n, seed)


def draw(
    candidates: DataFrame,
    key: Sequence[str],
    n: int,
    seed: int,
    replace: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Sample with or without replacement, uniformly or in proportion to a ``weight`` column."""
    if not replace:
        return sample_without_replacement(candidates, key, n, seed, weight)
    if weight is not None:
        return draw_weighted(candidates, key, n, seed, weight)
    return sample_with_replacement(candidates, key, n, seed)


def sample_per_group(
    df: DataFrame, group_by: Sequence[str], key: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``k`` distinct rows per group, numbered from 0 in ``pick_no``."""
    sampled = top_k_per_key(
        df, group_by, [random_bits(seed, *group_by, *key), *key], k, "pick_no"
    )
    return sampled.withColumn("pick_no", F.col("pick_no") - 1)


def join_sampled_groups(
    df: DataFrame, draws: DataFrame, key: Sequence[str], n: int
) -> DataFrame:
    """Join each of at most ``n`` draws to all rows of its sampled group."""
    sampled_keys = broadcast_if_small(draws.select("sample_id", *key), n)
    return df.join(sampled_keys, list(key)).select("sample_id", *df.columns)


class WeightedSampler:
    """Weighted sampler that computes cumulative weights once and reuses them across draws.

    Each candidate covers an interval of integer offsets as long as its ``weight``. Integer weights
    are used as is, and fractional weights are scaled to integers. ``n_tickets`` is the total
    number of offsets.
    """

    def __init__(self, candidates: DataFrame, key: Sequence[str], weight: str):
        eligible, self._n_owners, total_weight = _filter_positive_weights(
            candidates, weight
        )
        int_weight = F.col(weight).cast("bigint")
        if self._n_owners and not isinstance(
            eligible.schema[weight].dataType, IntegralType
        ):
            int_weight = F.ceil(
                F.col(weight).cast("double")
                / float(total_weight)
                * _SCALED_WEIGHT_TOTAL
            )
            total_weight = eligible.agg(F.sum(int_weight)).first()[0]
        intervals = add_running_total(
            eligible.withColumn("_tickets", int_weight), [], key, "_tickets"
        )
        self._runs = materialize(intervals)
        self._columns = eligible.columns
        self.n_tickets = int(total_weight)

    def draw_independently(self, n: int, seed: int) -> DataFrame:
        """Sample ``n`` candidates with replacement; return no rows if the total weight is zero."""
        n = n if self.n_tickets else 0
        return self._owners(
            _sample_offsets(self._runs.sparkSession, n, self.n_tickets, seed), n
        )

    def draw_distinct(self, n: int, seed: int) -> DataFrame:
        """Return the candidates at up to the first ``n`` offsets of a seeded permutation."""
        spark = self._runs.sparkSession
        n = min(n, self.n_tickets)
        sample_ids = spark.range(0, n, 1, get_task_count(spark, n)).toDF("sample_id")
        offset = permute_index(F.col("sample_id"), max(self.n_tickets, 1), seed)
        return self._owners(
            add_columns_with_pushdown_barrier(sample_ids, _ticket=offset), n
        )

    def _owners(self, draws: DataFrame, n: int) -> DataFrame:
        """Match each of the ``n`` draws to its candidate with an equi-join on binned offsets.

        Draws are uniformly distributed over the bins, so the join stays linear in candidates plus
        draws even if the weights are skewed.
        """
        n_bins = max(1, min(self._n_owners, n, _MAX_WEIGHT_RANGES))
        bin_width = self.n_tickets // n_bins + 1
        start, offset = F.col("before"), F.col("_ticket")
        end = start + F.col("_tickets") - 1
        bins = F.sequence(
            integer_divide(start, bin_width), integer_divide(end, bin_width)
        )
        binned_draws = draws.withColumn("_range", integer_divide(offset, bin_width))
        intervals = self._runs.withColumn("_range", F.explode(bins))
        if n <= self._n_owners + n_bins:
            binned_draws = broadcast_or_force_shuffle(binned_draws, n)
        else:
            intervals = broadcast_or_force_shuffle(intervals, self._n_owners + n_bins)
        matched = intervals.join(binned_draws, "_range").filter(
            offset.between(start, end)
        )
        return matched.select("sample_id", *self._columns)


def _sample_offsets(spark: SparkSession, n: int, total: int, seed: int) -> DataFrame:
    """Sample ``n`` offsets uniformly from ``[0, total)``, with replacement."""
    if n < 0:
        raise ValueError(f"cannot make {n} draws")
    draws = spark.range(n).toDF("sample_id")
    return draws.withColumn("_ticket", random_index(max(total, 1), seed, "sample_id"))


def _filter_positive_weights(
    candidates: DataFrame, weight: str
) -> tuple[DataFrame, int, float]:
    """Return the candidates with a positive weight, their count and their total weight."""
    w = F.col(weight)
    n_positive, total_weight, n_invalid = candidates.agg(
        F.count_if(w > 0), F.sum(w), F.count_if((w < 0) | ~is_finite(w))
    ).first()
    if n_invalid:
        raise DataQualityError(
            f"{n_invalid} candidates have a negative or non-finite {weight}"
        )
    return candidates.filter(w > 0), n_positive, total_weight or 0


def _require_candidates(n_candidates: int, n_required: int) -> int:
    if n_candidates < n_required:
        raise DataQualityError(
            f"the draw needs {n_required} candidates, but there are {n_candidates}"
        )
    return n_candidates
