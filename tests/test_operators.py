"""Tests for the operators on small DataFrames with skewed keys and other edge cases."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from chalkline.errors import DataQualityError, SchemaError
from chalkline.operators import aggregates, columns, joins, ordering, reshape, sampling
from chalkline.operators.components import connected_components
from chalkline.operators.neighbours import find_nearest_neighbours
from chalkline.operators.quantiles import exact_quantiles
from chalkline.operators.spelling import generate_candidate_pairs, find_similar_names
from tests.support.rows import assert_same_rows, create_df, group_rows, tuples


def get_partition_sizes(df):
    return [size for _, size in tuples(df.groupBy(F.spark_partition_id()).count())]


class TestColumns:
    def test_normalizes_names_and_rejects_collisions(self, spark):
        df = spark.range(1).select("id", "id", "id")
        raw_df = df.toDF(
            "EMPLOYEE ANNUAL \n SALARY", "Home Employee Dept.", "no\u00a0break"
        )
        normalized_df = columns.normalize_names(raw_df, {"employee_": ""})
        assert normalized_df.columns == ["annual_salary", "home_dept.", "no\u00a0break"]
        with pytest.raises(SchemaError, match="would be named"):
            columns.normalize_names(
                df.toDF("Age", "Employee Age", "x"), {"employee_": ""}
            )

    def test_selects_columns_by_name_position_and_range(self, spark):
        df = create_df(spark, "a int, `b.c` string, d int, e int", [(1, "É X", 3, 4)])
        projected_df = columns.project_columns(
            df, keep=[-1, "b.c", 0], drop=["a"], rename={"e": "z"}
        )
        assert (projected_df.columns, tuples(projected_df)) == (
            ["z", "b.c"],
            [(4, "É X")],
        )
        assert columns.column_range(df, "b.c", "d") == ["b.c", "d"]
        assert columns.prefix_columns(df, "p_", ["a", "d"]).columns == [
            "a",
            "p_b.c",
            "d",
            "p_e",
        ]
        assert tuples(columns.lowercase_strings(df)) == [(1, "é x", 3, 4)]
        with pytest.raises(SchemaError, match="typo"):
            columns.project_columns(df, drop=["typo"])

    def test_cast_nullable_int_preserves_nulls_and_rejects_fractions(self, spark):
        df = create_df(
            spark, "s string, d double", [("037063.0", 5.0), (None, float("nan"))]
        )
        assert tuples(columns.cast_nullable_int(df, "s", "d")) == [
            (37063, 5),
            (None, None),
        ]
        with pytest.raises(SparkRuntimeException, match="whole number"):
            columns.cast_nullable_int(
                create_df(spark, "d double", [(2.5,)]), "d"
            ).collect()

    def test_cast_required_int_truncates_and_rejects_nulls(self, spark):
        df = create_df(spark, "s string, d double", [("2.9", -2.9)])
        assert tuples(columns.cast_required_int(df, "s", "d")) == [(2, -2)]
        with pytest.raises(SparkRuntimeException, match="every row"):
            columns.cast_required_int(
                create_df(spark, "d double", [(None,)]), "d"
            ).collect()


class TestAggregatesAndJoins:
    def test_rollup_takes_max_per_column_and_keeps_null_first_value(self, spark):
        df = create_df(
            spark,
            "n int, key string, a int, b int, code int",
            [(2, "k", 9, None, 7), (1, "k", 3, 5, None), (0, None, 99, 99, 1)],
        )
        rollup_df = aggregates.cumulative_rollup(
            df, ["key"], {"x": "a", "y": "b"}, ["code"], "n"
        )
        assert tuples(rollup_df) == [("k", 9, 5, None)]

    def test_top_k_applies_limit_before_shuffle(self, spark):
        df = spark.range(1000).withColumn("key", F.col("id") < 900)
        top_df = aggregates.top_k_per_key(df, ["key"], [F.desc("id")], 2, "place")
        assert_same_rows(
            top_df, [(899, True, 1), (898, True, 2), (999, False, 1), (998, False, 2)]
        )
        assert "2, Partial" in top_df._jdf.queryExecution().executedPlan().toString()

    def test_joins_preserve_column_order_and_never_match_null_keys(self, spark):
        left = create_df(
            spark, "a string, key int", [("hit", 1), ("miss", 2), ("null", None)]
        )
        right = create_df(spark, "key int, b string", [(1, "x"), (1, "y"), (None, "z")])
        matched_rows = [("hit", 1, "x"), ("hit", 1, "y")]
        assert_same_rows(joins.look_up(left, right, "key"), matched_rows)
        assert_same_rows(joins.salted_lookup(left, right, "key"), matched_rows)
        assert_same_rows(joins.keep_matching(left, right, "key"), [("hit", 1)])
        unmatched_rows = [("miss", 2, None), ("null", None, None)]
        assert_same_rows(
            joins.enrich(left, right, "key"), matched_rows + unmatched_rows
        )
        with pytest.raises(SchemaError, match="both tables"):
            joins.enrich(left, left, "key")

    @pytest.mark.parametrize("join", [joins.enrich, joins.look_up, joins.keep_matching])
    def test_skewed_key_is_split_when_joined_to_aggregate(
        self, spark, configure, many_blocks, join
    ):
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
        configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
        key = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(-1)
        df = spark.range(0, 90_000, 1, 16).select(
            key.alias("key"), F.xxhash64("id").alias("x")
        )
        joined_df = join(df, df.groupBy("key").count(), "key", hot_keys=True)
        partition_sizes = Counter(
            row[-1] for row in tuples(joined_df.select("*", F.spark_partition_id()))
        )
        assert (
            partition_sizes.total() == 90_000 and max(partition_sizes.values()) < 15_000
        )

    def test_join_key_filter_is_pushed_down_to_both_scans(self, spark, tmp_path):
        spark.range(3).write.parquet(str(tmp_path / "t"))
        left, right = (spark.read.parquet(str(tmp_path / "t")) for _ in range(2))
        joined_df = joins.look_up(left, right.groupBy("id").count(), "id").filter(
            "id = 1"
        )
        assert (
            joined_df._jdf.queryExecution()
            .sparkPlan()
            .toString()
            .count("EqualTo(id,1)")
            == 2
        )


class TestReshape:
    def test_pivot_leaves_missing_cells_null_and_rejects_duplicates(self, spark):
        cells = [("a", "f", "F_A"), ("a", "m", "M_A"), ("b", "f", "F_B")]

        def pivot(rows):
            df = create_df(spark, "country string, gender string, id string", rows)
            return reshape.pivot_unique(
                df, ["country"], "gender", ["f", "m"], "id"
            ).collect()

        assert_same_rows(pivot(cells), [("a", "F_A", "M_A"), ("b", "F_B", None)])
        with pytest.raises(SparkRuntimeException, match="several f rows"):
            pivot([*cells, ("b", "f", None)])

    def test_expand_counts_balances_skewed_count_across_partitions(self, spark):
        counts = {"huge": 20_000_001, "edge": 10_000, "one": 1, "none": 0}
        expanded_df = reshape.expand_counts(
            create_df(spark, "key string, n bigint", counts.items()), "n"
        )
        summary_df = expanded_df.groupBy("key").agg(
            F.count("*"), F.max("copy"), F.sum("copy")
        )
        assert_same_rows(
            summary_df, [(k, n, n - 1, math.comb(n, 2)) for k, n in counts.items() if n]
        )
        parallelism = spark.sparkContext.defaultParallelism
        assert (
            max(get_partition_sizes(expanded_df))
            < 1.1 * sum(counts.values()) / parallelism
        )

    @pytest.mark.parametrize("count", [-1, None])
    def test_expand_counts_rejects_invalid_count(self, spark, count):
        with pytest.raises(DataQualityError):
            reshape.expand_counts(create_df(spark, "n bigint", [(3,), (count,)]), "n")


class TestOrdering:
    def test_row_numbers_follow_code_point_order_with_nulls_last(self, spark):
        names = ["", " ", "Z", "a", "é", "\uffee", "😀", None]
        df = create_df(
            spark, "name string", [(name,) for name in reversed(names)]
        ).repartition(3)
        assert_same_rows(ordering.add_row_numbers(df, ["name"]), zip(names, range(8)))

    def test_row_numbers_are_consecutive_across_partitions(self, spark, many_blocks):
        df = spark.range(5000).withColumn(
            "key", F.greatest(F.lit(2000), 5000 - F.col("id"))
        )
        numbered_df = ordering.add_row_numbers(df, ["key", "id"])
        sorted_rows = sorted(tuples(df), key=lambda row: row[::-1])
        assert_same_rows(
            numbered_df, [(*row, position) for position, row in enumerate(sorted_rows)]
        )
        assert max(get_partition_sizes(numbered_df)) < 1000

    def test_shuffle_rows_depends_on_seed_but_not_partitioning(self, spark):
        def get_shuffled_ids(seed, num_partitions, limit=None):
            df = ordering.shuffle_rows(
                spark.range(0, 3000, 1, num_partitions), ["id"], seed, limit=limit
            )
            return [key for key, _ in sorted(tuples(df), key=lambda row: row[1])]

        baseline = get_shuffled_ids(1, 1)
        assert baseline == get_shuffled_ids(1, 7) != get_shuffled_ids(2, 1)
        assert baseline[:100] == get_shuffled_ids(1, 3, limit=100)
        shuffled_df = ordering.shuffle_rows(spark.range(3000), ["id"], 1)
        partitioned_df = ordering.partition_by_position(shuffled_df, "position", 3000)
        assert [key for key, _ in partitioned_df.collect()] == baseline

    def test_running_total_splits_skewed_group_across_partitions(
        self, spark, many_blocks
    ):
        rows = [(None if n % 4 else str(n % 40), n, n % 7) for n in range(4000)]
        result_df = ordering.add_running_total(
            create_df(spark, "g string, n int, w int", rows), ["g"], ["n"], "w"
        )
        totals, prefix_sums = Counter(), []
        for group, _, weight in rows:
            prefix_sums.append(totals[group])
            totals[group] += weight
        assert_same_rows(
            result_df, [(*row, s, totals[row[0]]) for row, s in zip(rows, prefix_sums)]
        )
        assert max(get_partition_sizes(result_df.filter("total > 0"))) < 1000

    def test_exact_quantiles_match_numpy(self, spark):
        rng = np.random.default_rng(0)
        groups = {
            "hot": rng.integers(0, 900, 5000),
            "one": [4],
            "pair": [1, 2],
            "flat": [3] * 9,
        }
        counts = [
            (g, float(v), n)
            for g, values in groups.items()
            for v, n in Counter(values).items()
        ]
        probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "high": 1.0}
        result_df = exact_quantiles(
            create_df(spark, "g string, v double, n int", counts),
            ["g"],
            "v",
            "n",
            probabilities,
        )
        expected = [
            (g, *np.quantile(values, list(probabilities.values())))
            for g, values in groups.items()
        ]
        assert_same_rows(result_df, expected)


class TestSampling:
    @pytest.mark.parametrize("weight", [None, "w"])
    @pytest.mark.parametrize("replace", [True, False])
    def test_draws_depend_on_seed_but_not_partitioning_or_sample_size(
        self, spark, replace, weight
    ):
        def draw_sample(seed, num_partitions, n):
            keys_df = spark.range(0, 200, 1, num_partitions).withColumn(
                "w", F.col("id") % 3 / 2
            )
            return sorted(
                tuples(sampling.draw(keys_df, ["id"], n, seed, replace, weight))
            )

        baseline = draw_sample(1, 1, 50)
        assert [row[0] for row in baseline] == list(range(50))
        assert baseline == draw_sample(1, 5, 60)[:50] != draw_sample(2, 1, 50)
        assert replace or len({row[1] for row in baseline}) == 50
        assert weight is None or all(row[2] > 0 for row in baseline)

    @pytest.mark.parametrize("replace", [True, False])
    def test_sampling_probability_is_proportional_to_weight(self, spark, replace):
        keys_df = spark.range(100_000).withColumn("w", F.col("id") % 2 * 2 + 1)
        sample = tuples(sampling.draw(keys_df, ["id"], 4000, 7, replace, "w"))
        assert np.mean([weight == 3 for _, _, weight in sample]) == pytest.approx(
            0.75, abs=0.03
        )

    def test_sample_from_counts_handles_counts_too_large_to_expand(self, spark):
        counts_df = create_df(
            spark, "key string, n bigint", [("a", 3 * 10**15), ("b", 10**15), ("c", 0)]
        )
        sample = sorted(
            tuples(sampling.sample_from_counts(counts_df, ["key"], 4000, 7, "n"))
        )
        assert [draw_index for draw_index, _, _ in sample] == list(range(4000))
        assert Counter(key for _, key, _ in sample) == pytest.approx(
            {"a": 3000, "b": 1000}, abs=120
        )

    def test_smaller_sample_from_counts_is_prefix_of_larger_sample(self, spark):
        counts_df = spark.range(1000).withColumn("n", F.lit(1))

        def sample_ids(size):
            sample_df = sampling.sample_from_counts(counts_df, ["id"], size, 42, "n")
            return [row_id for _, row_id, _ in sorted(tuples(sample_df))]

        all_ids = sample_ids(2000)
        assert sorted(all_ids) == list(range(1000))
        assert (sample_ids(100), sample_ids(400)) == (all_ids[:100], all_ids[:400])
        assert abs(np.corrcoef(all_ids, range(1000))[0, 1]) < 0.12
        assert np.mean(np.diff(all_ids) > 0) == pytest.approx(0.5, abs=0.04)

    @pytest.mark.parametrize("weight", [-1.0, float("nan"), float("inf")])
    def test_draw_weighted_rejects_invalid_weight(self, spark, weight):
        keys_df = create_df(
            spark, "id int, w double", [(1, 1.0), (2, weight), (3, None)]
        )
        with pytest.raises(DataQualityError, match="1 candidates"):
            sampling.draw_weighted(keys_df, ["id"], 1, 0, "w")


def test_connected_components_are_found_across_partitions(spark):
    chain, star = range(600), range(1000, 1500)
    edges = [*itertools.pairwise(chain), *[(node, star[250]) for node in star]]
    edges += [(-1, -2), (-2, -1), (-7, -7), (-8, None)]
    result_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b", edges_per_task=60
    )
    components = [
        sorted(row["node"] for row in rows)
        for rows in group_rows(result_df, "component").values()
    ]
    assert sorted(components) == [[-2, -1], list(chain), list(star)]


@pytest.mark.parametrize("size", [1, 3, 900])
def test_nearest_neighbours_are_exact_with_duplicates_ties_and_outliers(spark, size):
    rng = np.random.default_rng(size)
    point_sets = [
        rng.standard_cauchy((300, 3)),
        rng.integers(0, 4, (300, 3)),
        np.ones((300, 3)),
    ]
    points = np.vstack(point_sets)[:size]
    df = create_df(
        spark,
        "id int, x double, y double, z double",
        [(n, *p) for n, p in enumerate(points)],
    )
    result_df = find_nearest_neighbours(df, "id", ["x", "y", "z"], k=4, cell_size=12)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    expected = [
        (n, *pair)
        for n, row in enumerate(distances)
        for pair in enumerate(sorted(row)[1:5], 1)
    ]
    assert_same_rows(
        [(a, rank, distances[a, b]) for a, rank, b, _ in tuples(result_df)], expected
    )


def test_similar_names_match_brute_force_at_any_length(spark):
    rng = random.Random(0)

    def apply_random_edits(name):
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(name))
            name = (
                name[:index]
                + rng.choice(["", "é", "b"])
                + name[index + rng.randint(0, 1) :]
            )
        return name

    lengths = [0, 1, 2, 3, 9, 20, *range(45, 54), 300]
    names = ["".join(rng.choices("abcé ", k=length)) for length in lengths]
    left, right = (
        create_df(
            spark, f"{side} string", {(apply_random_edits(name),) for name in names * 8}
        )
        for side in "ab"
    )
    all_pairs_df = left.join(right).withColumn("distance", F.levenshtein("a", "b"))
    assert_same_rows(
        find_similar_names(left, right), all_pairs_df.filter("distance <= 2")
    )


@pytest.mark.parametrize("n_names", [300, 2_000])
def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, n_names):
    rng = random.Random(1)
    prefix = "the most serene and federated maritime republic of "
    names = [prefix + "".join(rng.choices("abcdefghij", k=9)) for _ in range(n_names)]
    edited_names = [
        name[: n % 59] + "é" + name[n % 59 + n % 3 :] for n, name in enumerate(names)
    ]
    left = create_df(spark, "a string", zip(names))
    right = create_df(spark, "b string", zip(edited_names))
    candidate_pairs = {*tuples(generate_candidate_pairs(left, right).distinct())}
    assert {
        *tuples(left.repartition(8).join(right).filter("levenshtein(a, b, 2) >= 0"))
    } <= candidate_pairs
    assert len(candidate_pairs) < 2 * len(names)
