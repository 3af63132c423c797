"""Test the county jobs that sample data, write files or fit models."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from chalkline.errors import DataQualityError, OutputError, SchemaError
from chalkline.plans.county import (
    answer_keys,
    curves,
    dataset,
    draws,
    extracts,
    mask_use,
    steps,
)
from chalkline.plans.county import sql as county_sql
from chalkline.plans.county.trends import approx_reporting_counties
from tests.support import plain
from tests.support.files import read_csv_rows, local, write_inputs
from tests.support.rows import assert_same_rows, group_rows, records, tuples

COMPLETE_SHARES = (0.1, 0.1, 0.2, 0.2, 0.4)


def write_state_inputs(input_dir, **shares_by_state):
    """Write inputs from each state's list of county survey shares; ``None`` means no survey row."""
    counties = [
        (state, shares)
        for state, surveys in shares_by_state.items()
        for shares in surveys
    ]
    return write_inputs(
        input_dir,
        county_daily=[
            (n, "2021-01-01", f"County {n}", state, str(n), 10, 1)
            for n, (state, _) in enumerate(counties)
        ],
        mask_survey=[
            (f"{n:05d}", *shares) for n, (_, shares) in enumerate(counties) if shares
        ],
    )


@pytest.fixture(scope="module")
def eligible(sql):
    return dict(tuples(sql(county_sql.ELIGIBLE_STATES)))


@pytest.fixture(scope="module")
def weights(sql, eligible):
    totals = sql(
        f"SELECT state, sum(cases)::BIGINT FROM ({county_sql.COUNTY_ROLLUP}) GROUP BY 1"
    )
    return {
        state: total
        for state, total in tuples(totals)
        if state in eligible and total > 0
    }


def test_dataset_from_csv_matches_expected_rows(spark, tmp_path, out):
    (tmp_path / "county_daily.csv").write_text(
        "Date,county,state,fips,cases,deaths\n"
        "2021-01-01,Alder,North,1001.0,10,0\n"
        "2021-01-02,Alder,North,1001.0,15,1.0\n"
        "2021-01-03,ALDER,North,1001.0,14,1\n"
        "2021-01-01,Unknown,North,,7,0\n"
        "2021-01-01,Birch,South,,3,\n"
        "2021-01-02,Birch,South,2003.0,4,\n"
        "2021-01-01,Alder,South,2001.0,8,2\n"
        "pending,Alder,South,2001.0,99,9\n"
    )
    (tmp_path / "mask_survey.csv").write_text(
        "COUNTYFP,ALWAYS,NEVER,RARELY,SOMETIMES,FREQUENTLY\n"
        "01001,0.4,0.1,0.1,0.2,0.2\n"
        "02003,0.2,0.2,0.2,0.2,0.2\n"
    )
    assert_same_rows(
        dataset.county_survey_dataset(spark, str(tmp_path), out.root),
        [
            ("alder", "north", 15, 1, date(2021, 1, 3), 1001, *COMPLETE_SHARES),
            ("alder", "south", 8, 2, date(2021, 1, 1), 2001, *[None] * 5),
            ("birch", "south", 4, None, date(2021, 1, 2), None, *[None] * 5),
        ],
    )
    quarantined = [(7, "pending", "Alder", "South", "2001.0", 99, 9, "bad_date")]
    out = out.of("county_survey_dataset")
    assert_same_rows(out.report_table("quarantine").read(), quarantined)


def test_schema_error_names_missing_column(spark, tmp_path):
    spark.range(1).toDF("row_id").write.parquet(str(tmp_path / "county_daily.parquet"))
    with pytest.raises(SchemaError, match="county_daily lacks the columns .*'deaths'"):
        dataset.county_rollup(spark, str(tmp_path))


def test_each_extract_contains_all_counties_of_one_eligible_state(
    spark, data_dir, sql, eligible, out
):
    exported = records(extracts.state_extracts(spark, data_dir, out.root))
    sampled_states = {
        sample_id: state
        for sample_id, state, _ in tuples(steps.drawn_states(spark, data_dir))
    }
    by_state = group_rows(sql(county_sql.COUNTY_SURVEY_DATASET), "state")
    expected = [
        (sample_id, *row.values())
        for sample_id in range(200)
        for row in by_state[sampled_states[sample_id]]
    ]
    assert_same_rows(exported, expected, tolerance=0)
    assert_same_rows(steps.drawn_counties(spark, data_dir), expected, tolerance=0)

    counts = Counter(sampled_states.values())
    expected_count = 200 / len(eligible)
    assert counts.keys() <= eligible.keys()
    assert all(
        abs(counts[state] - expected_count) <= 5 * math.sqrt(expected_count) + 3
        for state in eligible
    )

    extracts_dir = local(out.path("extracts"))
    assert len(list(extracts_dir.iterdir())) == 400
    for sample_id in (0, 199):
        header, *lines = read_csv_rows(extracts_dir / f"county_{sample_id}.csv")
        sheet = plain.parse_sheet_cells(
            (extracts_dir / f"county_{sample_id}.xlsx").read_bytes()
        )
        assert header == list(sheet[1].values()) == dataset.DATASET_COLUMNS
        assert [line[0] for line in lines] == sorted(
            r["county"] for r in by_state[sampled_states[sample_id]]
        )
        assert len(sheet) == len(lines) + 1


def test_samples_only_large_states_with_mask_data(spark, tmp_path):
    shares_by_state = {
        "full": [COMPLETE_SHARES] * 15,
        "small": [COMPLETE_SHARES] * 14,
        "blank": [None] * 20,
        "sparse": [COMPLETE_SHARES] + [None] * 14,
    }
    input_dir = write_state_inputs(tmp_path, **shares_by_state)
    extracts_df = extracts.state_extracts(
        spark, input_dir, n=2, replace=False, weight="cases"
    )
    assert {state: len(r) for state, r in group_rows(extracts_df, "state").items()} == {
        "full": 15,
        "sparse": 15,
    }
    with pytest.raises(DataQualityError, match="needs 3 candidates, but there are 2"):
        draws.draw_without_replacement(spark, input_dir, n=3)


@pytest.mark.parametrize(
    ("polls", "complaint"),
    [
        ([(0.1, None, None, None, None)] * 15, "lack a share"),
        ([COMPLETE_SHARES] * 14, "there are 0"),
    ],
)
def test_failed_validation_writes_no_extracts(spark, tmp_path, out, polls, complaint):
    with pytest.raises(DataQualityError, match=complaint):
        extracts.state_extracts(
            spark, write_state_inputs(tmp_path, only=polls), out.root, n=3
        )
    assert not local(out.path("extracts")).exists()


def test_resumed_export_matches_uninterrupted_export(spark, data_dir):
    samples = tuples(steps.drawn_states(spark, data_dir, n=250))
    expected = [(*sample, 1 + sample[0] // 100) for sample in samples]
    assert_same_rows(extracts.state_extracts_resume(spark, data_dir), expected)


def test_restart_keeps_completed_extracts_and_rewrites_partial_files(
    spark, tmp_path, out
):
    input_dir = write_state_inputs(
        tmp_path, north=[COMPLETE_SHARES] * 15, south=[COMPLETE_SHARES] * 15
    )
    counties_df = dataset.load_dataset(spark, input_dir, out)
    extracts.resume_export(counties_df, out, n=5, seed=1, stop_after=3)
    extracts_dir = local(out.path("extracts"))
    inodes = {path: path.stat().st_ino for path in extracts_dir.iterdir()}
    # Simulate a partial file left by a crash mid-write.
    (extracts_dir / "county_3.csv").write_text('county,state\n"torn')

    rows = records(
        extracts.state_extracts_continue(spark, input_dir, out.root, n=5, seed=1)
    )
    assert sorted((r["sample_id"], r["n_rows"], r["written_in"]) for r in rows) == [
        (sample_id, 15, 1 if sample_id < 3 else 2) for sample_id in range(5)
    ]
    assert len(inodes) == 3 and all(
        path.stat().st_ino == inode for path, inode in inodes.items()
    )
    with pytest.raises(OutputError, match="seed 1"):
        extracts.resume_export(counties_df, out, n=5, seed=2)


def test_sampling_without_replacement_selects_half_of_states(spark, data_dir, eligible):
    rows = sorted(tuples(draws.draw_without_replacement(spark, data_dir)))
    assert [sample_id for sample_id, _, _ in rows] == list(
        range(math.ceil(len(eligible) / 2))
    )
    assert len({row[1:] for row in rows} & eligible.items()) == len(rows)


def test_weighted_sampling_is_proportional_to_cases(spark, data_dir, weights):
    rows = sorted(tuples(draws.draw_weighted(spark, data_dir)))
    assert [sample_id for sample_id, _, _ in rows] == list(range(10_000))
    counts = Counter(row[1:] for row in rows)
    assert counts.keys() <= weights.items()
    for state, weight in weights.items():
        expected_count = 10_000 * weight / sum(weights.values())
        assert (
            abs(counts[state, weight] - expected_count)
            <= 5 * math.sqrt(expected_count) + 5
        )


def test_weighted_sampling_without_replacement_selects_quarter_of_states(
    spark, data_dir, weights
):
    rows = sorted(tuples(draws.draw_weighted_distinct(spark, data_dir)))
    assert [sample_id for sample_id, _, _ in rows] == list(
        range(math.ceil(len(weights) / 4))
    )
    assert len({row[1:] for row in rows} & weights.items()) == len(rows)


def test_stratified_sample_is_capped_and_uniform_per_state(spark, data_dir, sql):
    samples = group_rows(draws.stratified_county_sample(spark, data_dir), "state")
    by_state = group_rows(sql(county_sql.COUNTY_ROLLUP), "state")
    assert samples.keys() == by_state.keys()
    deviation = 0
    for state, rows in by_state.items():
        counties = sorted((r["county"], r["cases"], r["deaths"]) for r in rows)
        sampled = {(r["county"], r["cases"], r["deaths"]) for r in samples[state]}
        assert sorted(r["pick_no"] for r in samples[state]) == list(
            range(min(15, len(rows)))
        )
        assert len(sampled & set(counties)) == len(samples[state])
        first_half = counties[: len(rows) // 2]
        deviation += len(sampled & set(first_half)) - len(sampled) * len(
            first_half
        ) / len(rows)
    assert abs(deviation) <= 2.5 * math.sqrt(sum(map(len, samples.values()))) + 1


def test_shuffled_order_is_uncorrelated_with_input_order(spark, data_dir, sql):
    shuffled = draws.shuffle_rows(spark, data_dir).toArrow().sort_by("position")
    ids = shuffled["row_id"].to_numpy()
    n_rows = shuffled.num_rows
    assert shuffled["position"].to_pylist() == list(range(n_rows))
    assert sorted(ids) == sorted(
        sql("SELECT row_id FROM county_daily")["row_id"].to_pylist()
    )
    assert abs(np.corrcoef(np.argsort(ids), np.arange(n_rows))[0, 1]) <= 5 / math.sqrt(
        n_rows
    )
    assert abs(np.mean(np.diff(ids) > 0) - 0.5) <= 2 / math.sqrt(n_rows)


def test_approx_reporting_counties_is_within_tolerance(spark, data_dir, sql):
    estimated = sorted(tuples(approx_reporting_counties(spark, data_dir)))
    exact = sorted(tuples(sql(county_sql.EXACT_REPORTING_COUNTIES)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=3)


def test_monotone_curves_match_isotonic_min_max_formula(spark, data_dir, sql):
    expected = []
    for rows in group_rows(sql(county_sql.CASE_CURVES), "county", "state").values():
        rows.sort(key=lambda row: row["date"])
        prefix_sums = np.cumsum([0] + [row["cases"] for row in rows])
        start, end = np.ogrid[: len(rows), : len(rows)]
        means = (prefix_sums[end + 1] - prefix_sums[start]) / np.maximum(
            end - start + 1, 1
        )
        fitted = [means[: i + 1, i:].min(axis=1).max() for i in range(len(rows))]
        expected += [(*row.values(), float(value)) for row, value in zip(rows, fitted)]
    assert_same_rows(curves.monotone_case_curves(spark, data_dir), expected)


def test_growth_curves_recover_known_parameters(spark, tmp_path):
    start = date(2021, 1, 1)
    cases_by_county = {
        "early": [round(5000 / (1 + math.exp(-0.3 * (day - 12)))) for day in range(60)],
        "late": [
            round(90_000 / (1 + math.exp(-0.1 * (day - 70)))) for day in range(60)
        ],
        "doubling": [round(20 * 2 ** (day / 7)) for day in range(60)],
        "flat": [7] * 60,
        "negative": [-day for day in range(60)],
        "brief": [1, 2, 3],
    }
    reports = [
        (str(start + timedelta(day)), county, "s", None, cases, 0)
        for county, totals in cases_by_county.items()
        for day, cases in enumerate(totals)
        if day % 7 != 5
    ]
    input_dir = write_inputs(
        tmp_path, county_daily=[(n, *row) for n, row in enumerate(reports)]
    )
    fits = {
        row["county"]: row
        for row in records(curves.county_growth_curves(spark, input_dir))
    }
    assert {
        county: (fit["status"], fit["peak_date"]) for county, fit in fits.items()
    } == {
        "early": ("peaked", start + timedelta(12)),
        "late": ("still_rising", start + timedelta(70)),
        "doubling": ("no_slowdown", None),
        "flat": ("no_growth", None),
        "negative": ("no_growth", None),
        "brief": ("too_few_reports", None),
    }
    for county, expected_params in {
        "early": (5000, 0.3),
        "late": (90_000, 0.1),
    }.items():
        assert (
            fits[county]["final_size"],
            fits[county]["growth_rate"],
        ) == pytest.approx(expected_params, 1e-3)


def test_growth_curves_fit_stored_reports_with_low_error(spark, data_dir, sql):
    fits = records(curves.county_growth_curves(spark, data_dir))
    assert len(fits) == len(group_rows(sql(county_sql.CASE_CURVES), "county", "state"))
    errors = [
        fit["rmse"] / fit["last_cases"] for fit in fits if fit["status"] == "peaked"
    ]
    assert len(errors) > 0.8 * len(fits) and np.median(errors) < 0.04


def test_fatality_model_solves_likelihood_equations(spark, data_dir, sql, out):
    fitted = group_rows(
        answer_keys.fatality_model(spark, data_dir, out.root), "county", "state"
    )
    points = records(
        sql(f"FROM ({county_sql.FATALITY_POINTS}) WHERE deaths BETWEEN 0 AND cases")
    )
    assert len(fitted) == len(points)
    predicted = np.array(
        [fitted[p["county"], p["state"]][0]["expected_deaths"] for p in points]
    )
    cases, deaths, x = (
        np.array([p[name] for p in points]) for name in ("cases", "deaths", "x")
    )
    design_matrix = np.column_stack([np.ones(len(points)), x, np.log(cases)])
    assert design_matrix.T @ predicted == pytest.approx(
        design_matrix.T @ deaths, rel=1e-9
    )

    out = out.of("fatality_model")
    model = {
        row["term"]: row for row in records(out.report_table("coefficients").read())
    }
    coefficients = [
        model[term]["estimate"] for term in ("intercept", "masks_always", "ln_cases")
    ]
    assert np.log(predicted / (cases - predicted)) == pytest.approx(
        design_matrix @ coefficients
    )
    assert model["intercept"]["converged"]


@pytest.fixture(scope="module")
def profiles(sql):
    rows = tuples(sql("FROM mask_survey WHERE isfinite(COLUMNS(* EXCLUDE countyfp))"))
    return {row[0]: np.array(row[1:]) for row in rows}


def test_similar_counties_match_brute_force_nearest_neighbours(
    spark, data_dir, profiles
):
    neighbours = group_rows(mask_use.similar_counties(spark, data_dir), "countyfp")
    all_profiles = np.array(list(profiles.values()))
    assert neighbours.keys() == profiles.keys()
    for county, rows in neighbours.items():
        rows.sort(key=lambda row: row["place"])
        expected = np.sort(np.linalg.norm(all_profiles - profiles[county], axis=1))[1:6]
        actual = [
            np.linalg.norm(profiles[row["neighbour"]] - profiles[county])
            for row in rows
        ]
        assert [row["place"] for row in rows] == [1, 2, 3, 4, 5]
        assert len({row["neighbour"] for row in rows} - {county}) == 5
        assert np.allclose(
            [actual, [row["distance"] for row in rows]], expected, 0, 1e-12
        )


def test_clusters_converge_and_are_no_worse_than_quantile_baseline(
    spark, data_dir, profiles, out
):
    rows = records(mask_use.mask_profile_clusters(spark, data_dir, out.root))
    assert sorted(row["countyfp"] for row in rows) == sorted(profiles)
    points = np.array([profiles[row["countyfp"]] for row in rows])
    labels = np.array([row["cluster"] for row in rows])
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]

    assert [row["distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert list(centroids[:, -1]) == sorted(centroids[:, -1])
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    quantile_bins = np.array_split(points[np.argsort(points[:, -1])], 5)
    assert (assigned_distances**2).sum() <= 1.05 * sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quantile_bins
    )
    stored_centroids = sorted(tuples(out.table("centres").read()))
    assert np.allclose([row[2:] for row in stored_centroids], centroids)


def compute_imputation_errors(rows, counties):
    """Return the labelled row count, the model RMSE and the baseline RMSE.

    The baseline is the mean over other FIPS codes in the same state, falling back to all states.
    """
    fips_by_county = {
        (row["county"], row["state"]): row["fips"] for row in records(counties)
    }
    rows = [row | {"fips": fips_by_county[row["county"], row["state"]]} for row in rows]
    labelled = [
        r for r in rows if r["masks_always"] is not None and 0 <= r["masks_always"] <= 1
    ]
    by_state = group_rows(labelled, "state")
    errors = []
    for row in labelled:
        peers = [peer for peer in by_state[row["state"]] if peer["fips"] != row["fips"]]
        peers = peers or [peer for peer in labelled if peer["fips"] != row["fips"]]
        predictions = row["predicted"], np.mean(
            [peer["masks_always"] for peer in peers]
        )
        errors.append(np.array(predictions) - row["masks_always"])
    return len(errors), *np.sqrt(np.mean(np.square(errors), axis=0))


def test_imputation_outperforms_state_mean_baseline(spark, stored_dir):
    rows = records(mask_use.survey_imputation(spark, stored_dir))
    _, model_rmse, baseline_rmse = compute_imputation_errors(
        rows, dataset.load_dataset(spark, stored_dir)
    )
    assert model_rmse <= baseline_rmse


def test_imputation_handles_edge_case_counties(spark, data_dir, sql, out):
    rows = records(mask_use.survey_imputation(spark, data_dir, out.root))
    observed = sql(
        f"SELECT county, state, masks_always FROM ({county_sql.COUNTY_SURVEY_DATASET})"
    )
    assert_same_rows([row[:3] for row in tuples(rows)], observed)
    assert all(0 <= row["predicted"] <= 1 for row in rows)

    n_labelled, model_rmse, baseline_rmse = compute_imputation_errors(
        rows, sql(county_sql.COUNTY_SURVEY_DATASET)
    )
    assert model_rmse <= 1.05 * baseline_rmse
    report_df = out.of("survey_imputation").report_table("held_out_error").read()
    assert_same_rows(report_df, [(n_labelled, model_rmse, baseline_rmse)])


def test_imputation_has_no_target_leakage(spark, tmp_path):
    daily_rows = [
        (n, None, f"c{n}", f"s{n % 3}", str(n % 59), 10 * n, n % 7) for n in range(60)
    ]

    def predict(target_share):
        survey_rows = [
            (str(n), *COMPLETE_SHARES[:4], 0.2 + n % 3 / 4 if n else target_share)
            for n in range(59)
        ]
        input_dir = write_inputs(
            tmp_path / str(target_share),
            county_daily=daily_rows,
            mask_survey=survey_rows,
        )
        return {
            r["county"]: r["predicted"]
            for r in records(mask_use.survey_imputation(spark, input_dir))
        }

    low, high = predict(0.0), predict(1.0)
    assert (low["c0"], low["c59"]) == (high["c0"], high["c59"])
    assert low != high
