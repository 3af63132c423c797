"""DuckDB reference queries for the canopy jobs and steps, each named after its function."""

_BINS = """
SELECT county, value,
       CASE WHEN value IS NOT NULL AND isfinite(count) AND count >= 0
            THEN trunc(count)::BIGINT END AS cells
FROM canopy_bins
"""

DEFLATION_CHECK = f"""
SELECT county, total_cells, area_km2,
       (total_cells::HUGEINT * 900 // 1000000 - area_km2)::BIGINT AS excess_km2,
       zero_cells, zero_cells - excess_km2 AS zero_after,
       CASE WHEN n_bad > 0 THEN 'bad_bin' WHEN area_km2 IS NULL THEN 'no_area'
            WHEN excess_km2 <= 0 THEN 'no_excess' WHEN zero_cells IS NULL THEN 'no_zero_bin'
            WHEN zero_after <= 0 THEN 'zero_exhausted' ELSE 'ok' END AS verdict
FROM (
    SELECT county, coalesce(sum(cells), 0)::BIGINT AS total_cells, count(*) - count(cells) AS n_bad,
           (sum(cells) FILTER (value = 0))::BIGINT AS zero_cells
    FROM ({_BINS}) GROUP BY county
) LEFT JOIN county_areas USING (county)
"""

CANOPY_DEFLATE_CELLS = f"""
SELECT county, value, count_raw, if(value = 0, zero_after, count_raw) AS count_km2,
       if(value = 0, nullif(greatest(count_raw - excess_km2 * 1000000 // 900, 0), 0), count_raw)
           AS count_cells
FROM (SELECT county, value, sum(cells)::BIGINT AS count_raw FROM ({_BINS}) GROUP BY ALL)
JOIN ({DEFLATION_CHECK}) USING (county) WHERE verdict = 'ok'
"""

RASTER_CELLS = """
SELECT county, tile_id, i, 32 * tile_row + i // 32 AS y, 32 * tile_col + i % 32 AS x, value
FROM (
    SELECT *, unnest(cells) AS value, generate_subscripts(cells, 1) - 1 AS i
    FROM (FROM canopy_tiles
          QUALIFY tile_id = max(tile_id) OVER (PARTITION BY county, tile_row, tile_col))
)
WHERE value BETWEEN 0 AND 100
"""

RASTER_HISTOGRAM = f"""
SELECT county, value, count(*) AS n_cells,
       count(*) / sum(count(*)) OVER (PARTITION BY county) AS share
FROM ({RASTER_CELLS}) GROUP BY county, value
"""

RASTER_OVERVIEW = f"""
SELECT county, floor(y / 10)::INT AS block_row, floor(x / 10)::INT AS block_col,
       count(*)::INT AS n_cells, avg(value) AS mean_cover
FROM ({RASTER_CELLS}) WHERE i < 1024 GROUP BY ALL
"""

FILE_COUNTIES = """
SELECT path, replace(parse_filename(path, true, 'forward_slash'), '_canopy', '') AS county
FROM canopy_files
"""

EARLIER_EDITION = "SELECT *, 'old' AS edition FROM canopy_bins"

INTEGER_BINS = """
SELECT county, value, trunc(b.count)::BIGINT AS count FROM canopy_bins b
WHERE value IS NOT NULL AND isfinite(b.count)
"""

EXCESS_AREAS = (
    f"SELECT county, total_cells, area_km2, excess_km2 FROM ({DEFLATION_CHECK})"
)
