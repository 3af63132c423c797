"""Test the canopy jobs against cell-level reference implementations in plain Python."""

import math
from collections import Counter, defaultdict
from pathlib import PurePosixPath
from xml.etree import ElementTree

import numpy as np
import pytest

from chalkline.plans.canopy import maps, patches, statistics, steps
from chalkline.plans.canopy import sql as canopy_sql
from chalkline.streaming.canopy import stream_canopy_files
from tests.support import plain
from tests.support.files import local
from tests.support.rows import assert_same_rows, group_rows, records, tuples


def county_from_path(path):
    return PurePosixPath(path).stem.replace("_canopy", "")


@pytest.fixture(scope="module")
def files(sql):
    return {
        path: plain.parse_dbase_records(content)
        for path, content in tuples(sql("FROM canopy_files"))
    }


@pytest.fixture(scope="module")
def accepted(sql, files):
    """Return the area-corrected, non-empty histogram bins of each valid file."""
    areas = dict(tuples(sql("FROM county_areas")))
    valid_files = {}
    for path, rows in files.items():
        area = areas.get(county_from_path(path))
        if not rows or area is None or any(None in row or row[2] < 0 for row in rows):
            continue
        bins = Counter()
        for _, value, count in rows:
            bins[int(value)] += int(count)
        excess = bins.total() * 900 // 1_000_000 - area
        bins[0] -= excess
        if excess > 0 and bins[0] > 0:
            valid_files[path] = +bins
    return valid_files


@pytest.fixture(scope="module")
def population(accepted):
    cell_counts = Counter()
    for path, bins in accepted.items():
        cell_counts.update(
            {(county_from_path(path), value): count for value, count in bins.items()}
        )
    return cell_counts


def assert_representative_sample(sample, population):
    """Assert that county and value frequencies in the sample approximate the population's."""
    assert set(sample) <= population.keys()
    for key_index in (0, 1):
        population_counts = Counter()
        sample_counts = Counter(cell[key_index] for cell in sample)
        for cell, count in population.items():
            population_counts[cell[key_index]] += count
        for label, size in population_counts.items():
            expected_count = len(sample) * size / population_counts.total()
            assert (
                abs(sample_counts[label] - expected_count)
                <= 6 * math.sqrt(expected_count) + 6
            )


def test_expanded_cells_match_bin_counts(spark, data_dir, population):
    counts_df = (
        steps.unshuffled_cells(spark, data_dir).groupBy("county", "value").count()
    )
    assert_same_rows(counts_df, [(*cell, count) for cell, count in population.items()])


def cells_by_county(bins):
    county_cells = defaultdict(list)
    for county, value, count in bins:
        if value is not None and count is not None and 1 <= count < math.inf:
            county_cells[county] += [value] * int(count)
    return {county: np.sort(cells) for county, cells in county_cells.items()}


def test_summary_matches_cell_level_statistics(spark, data_dir, population):
    expected = []
    for county, cells in cells_by_county(
        (*c, n) for c, n in population.items()
    ).items():
        quartiles = [int(cells[math.ceil(len(cells) * k / 4) - 1]) for k in (1, 2, 3)]
        expected.append(
            (
                county,
                len(cells),
                cells.mean(),
                cells.std(),
                *quartiles,
                np.mean(cells == 0),
            )
        )
    assert_same_rows(statistics.canopy_summary(spark, data_dir), expected)


def test_change_matches_cell_level_statistics(spark, data_dir, sql, files):
    old_cells = cells_by_county(tuples(sql("FROM canopy_bins")))
    new_cells = cells_by_county(
        (county_from_path(p), *row[1:])
        for p, rows in files.items()
        for row in rows or []
    )
    expected = []
    for county in old_cells.keys() & new_cells.keys():
        a, b = old_cells[county], new_cells[county]
        values = np.union1d(a, b)
        cdf_diffs = a.searchsorted(values, "right") / len(a) - b.searchsorted(
            values, "right"
        ) / len(b)
        expected.append(
            (county, len(a), len(b), a.mean(), b.mean(), np.abs(cdf_diffs).max())
        )
    assert_same_rows(statistics.canopy_change(spark, data_dir), expected)


def test_patches_match_flood_fill(spark, data_dir, sql):
    rows = records(
        sql(f"FROM ({canopy_sql.RASTER_CELLS}) WHERE value >= 50 AND i < 1024")
    )
    unvisited = {(row["county"], row["y"], row["x"]): row for row in rows}
    expected = []
    for start in sorted(unvisited):
        patch = [unvisited.pop(start)] if start in unvisited else []
        for cell in patch:
            for dy, dx in ((0, 1), (1, 0), (0, -1), (-1, 0)):
                if neighbour := unvisited.pop(
                    (cell["county"], cell["y"] + dy, cell["x"] + dx), None
                ):
                    patch.append(neighbour)
        if patch:
            n_tiles = len({cell["tile_id"] for cell in patch})
            expected.append(
                (
                    *start,
                    len(patch),
                    n_tiles,
                    np.mean([cell["value"] for cell in patch]),
                )
            )
    assert_same_rows(patches.canopy_patches(spark, data_dir), expected)


def test_maps_render_every_non_empty_block(spark, data_dir, sql, out):
    map_rows = records(maps.canopy_maps(spark, data_dir, out.root, pixels=20))
    assert len(map_rows) == len(sql("SELECT DISTINCT county FROM canopy_tiles"))
    cells = group_rows(
        sql(f"FROM ({canopy_sql.RASTER_CELLS}) WHERE i < 1024"), "county"
    )
    for map_row in map_rows:
        blocks, scale = defaultdict(list), map_row["scale"]
        for cell in cells.get(map_row["county"], []):
            blocks[cell["x"] // scale, cell["y"] // scale].append(cell["value"])
        svg = ElementTree.parse(local(out.path("maps")) / map_row["file"]).getroot()
        actual_red = {
            (int(p.get("x")), int(p.get("y"))): int(p.get("fill")[1:3], 16) for p in svg
        }
        expected_red = {
            coords: 245 - 2.35 * np.mean(values) for coords, values in blocks.items()
        }
        assert (
            actual_red == pytest.approx(expected_red, abs=0.501)
            and len(svg) == map_row["n_pixels"]
        )

        left, top, width, height = map(int, svg.get("viewBox").split())
        assert max(width, height) <= 21
        assert all(
            0 <= x - left < width and 0 <= y - top < height for x, y in actual_red
        )


def test_stream_aggregates_valid_files(spark, data_dir, files, accepted, out):
    cell_counts = sum(accepted.values(), Counter())
    n_files = Counter(value for bins in accepted.values() for value in bins)
    expected = [(value, count, n_files[value]) for value, count in cell_counts.items()]
    assert_same_rows(stream_canopy_files(spark, data_dir, out.root), expected)
    out = out.of_stream("stream_canopy_files")
    rejected = [(path,) for path in files.keys() - accepted.keys()]
    assert_same_rows(out.report_table("rejected_files").read().select("path"), rejected)
