"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each constant is named for what it computes and reads the tables as views
under their own names. ``ORACLES`` maps the job name to its SQL.
"""

#: Survey files matching their directory's pattern, with lower-cased tile and priority.
FILE_CATALOG_SQL = r"""
SELECT path,
       lower(CASE
         WHEN regexp_matches(path, '^/data/survey3/laz/(?i:C_([A-Za-z0-9_]+)\.LAZ)$')
           THEN regexp_extract(path, '^/data/survey3/laz/(?i:C_([A-Za-z0-9_]+)\.LAZ)$', 1)
         WHEN regexp_matches(path, '^/data/survey2/merged/(?i:([A-Za-z0-9_]+)\.laz)$')
           THEN regexp_extract(path, '^/data/survey2/merged/(?i:([A-Za-z0-9_]+)\.laz)$', 1)
         ELSE regexp_extract(path, '^/data/survey2/extra/(?i:unit_([A-Za-z0-9_]+)\.laz)$', 1) END) AS tile_id,
       CAST(CASE WHEN regexp_matches(path, '^/data/survey3/laz/(?i:C_([A-Za-z0-9_]+)\.LAZ)$') THEN 0 ELSE 1 END
            AS INTEGER) AS priority
FROM point_files
WHERE regexp_matches(path, '^/data/survey3/laz/(?i:C_([A-Za-z0-9_]+)\.LAZ)$')
   OR regexp_matches(path, '^/data/survey2/merged/(?i:([A-Za-z0-9_]+)\.laz)$')
   OR regexp_matches(path, '^/data/survey2/extra/(?i:unit_([A-Za-z0-9_]+)\.laz)$')
"""

#: Per tile, every catalogued file of its lowest priority.
BEST_PRIORITY_FILES_SQL = f"""
WITH catalog AS ({FILE_CATALOG_SQL})
SELECT path, tile_id, priority FROM catalog
QUALIFY priority = min(priority) OVER (PARTITION BY tile_id)
"""

#: Files and generations each footprint tile is measured from.
TILE_FILES_SQL = f"""
WITH picked AS ({BEST_PRIORITY_FILES_SQL}),
agg AS (
  SELECT tile_id, list_sort(list(path)) AS paths,
         list_sort(list(DISTINCT CAST(CASE WHEN priority = 0 THEN 3 ELSE 2 END AS INTEGER))) AS versions
  FROM picked GROUP BY tile_id)
SELECT lower(t.unit) AS tile_id, coalesce(a.paths, CAST([] AS VARCHAR[])) AS paths,
       coalesce(a.versions, CAST([] AS INTEGER[])) AS versions, a.paths IS NULL AS skipped
FROM footprint_tiles t LEFT JOIN agg a ON a.tile_id = lower(t.unit)
"""

#: Bounding box and owned lower-left edge line of each footprint tile.
TILE_EDGES_SQL = """
WITH b AS (
  SELECT lower(unit) AS tile_id,
         list_min([p.x FOR p IN flatten(geom)]) AS xmin, list_min([p.y FOR p IN flatten(geom)]) AS ymin,
         list_max([p.x FOR p IN flatten(geom)]) AS xmax, list_max([p.y FOR p IN flatten(geom)]) AS ymax
  FROM footprint_tiles)
SELECT tile_id, xmin, ymin, xmax, ymax,
       [{'x': xmax, 'y': ymin}, {'x': xmin, 'y': ymin}, {'x': xmin, 'y': ymax}] AS edge
FROM b
"""

_SHEET_BOXES = """
  SELECT lower(unit) AS tile_id, survey_version, file_date,
         list_min([p.x FOR p IN flatten(geom)]) AS xmin, list_min([p.y FOR p IN flatten(geom)]) AS ymin,
         list_max([p.x FOR p IN flatten(geom)]) AS xmax, list_max([p.y FOR p IN flatten(geom)]) AS ymax
  FROM survey_tiles
"""

#: Newer-survey sheets touching an older-survey sheet (shared boundary, no shared interior).
BORDER_SHEETS_SQL = f"""
WITH s AS ({_SHEET_BOXES})
SELECT a.tile_id, CAST(2 AS INTEGER) AS survey_version, min(a.file_date) AS file_date
FROM s a JOIN s b ON a.survey_version = 3 AND b.survey_version = 2
 AND a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
 AND NOT (a.xmin < b.xmax AND b.xmin < a.xmax AND a.ymin < b.ymax AND b.ymin < a.ymax)
GROUP BY a.tile_id
"""

#: Every survey sheet that is not a border sheet.
INTERIOR_SHEETS_SQL = f"""
WITH border AS ({BORDER_SHEETS_SQL})
SELECT lower(unit) AS tile_id, survey_version, file_date FROM survey_tiles
WHERE lower(unit) NOT IN (SELECT tile_id FROM border)
"""

#: Measuring routes of every footprint tile.
ROUTES_SQL = f"""
WITH border AS ({BORDER_SHEETS_SQL}),
interior AS ({INTERIOR_SHEETS_SQL}),
sel AS (SELECT DISTINCT lower(unit) AS tile_id FROM footprint_tiles),
sheet AS (SELECT lower(unit) AS tile_id, arg_min(file_date, id) AS sheet_date,
                 arg_min(survey_version, id) AS survey_version FROM survey_tiles GROUP BY 1)
SELECT s.tile_id, 'rest' AS route, CAST(sh.survey_version AS INTEGER) AS survey_version, sh.sheet_date AS survey_date
FROM sel s JOIN sheet sh USING (tile_id) WHERE s.tile_id NOT IN (SELECT tile_id FROM border)
UNION ALL
SELECT s.tile_id, 'border_old', CAST(2 AS INTEGER), b.file_date FROM sel s JOIN border b USING (tile_id)
UNION ALL
SELECT s.tile_id, 'border_new', CAST(3 AS INTEGER), sh.sheet_date
FROM sel s JOIN border b USING (tile_id) LEFT JOIN sheet sh USING (tile_id)
"""

#: Footprint tiles matched by name to survey sheets with a known generation.
MATCHED_SHEETS_SQL = """
SELECT DISTINCT lower(t.unit) AS tile_id, lower(s.unit) AS survey_tile_id, s.survey_version
FROM footprint_tiles t JOIN survey_tiles s ON lower(t.unit) = lower(s.unit)
WHERE s.survey_version IS NOT NULL
"""

#: Register rows with IDs left-padded to 16 characters.
NORMALISED_REGISTER_SQL = """
SELECT gid, CASE WHEN length(building_id) < 16 THEN lpad(building_id, 16, '0') ELSE building_id END AS building_id,
       record_inactive, record_correction, official, under_investigation, document_number, document_date,
       build_year, valid_from, valid_to, geom, status
FROM footprints
"""

#: Municipality code and construction date of every register row.
REGISTER_FIELDS_SQL = f"""
WITH r AS ({NORMALISED_REGISTER_SQL})
SELECT gid, building_id, substr(building_id, 1, 4) AS municipality,
       CASE WHEN build_year > 0 THEN make_date(build_year, 1, 1) END AS build_date
FROM r
"""

#: Tiles of each stored quality run with fewer output buildings than register footprints.
COVERAGE_GAPS_SQL = """
WITH items AS (SELECT id, run_ts, unnest(building_cnt) AS b FROM quality_history)
SELECT id, run_ts, b.tile_id AS tile_id, b.register_cnt AS register_cnt,
       CAST(coalesce(b.built_cnt, 0) AS INTEGER) AS built_cnt
FROM items WHERE coalesce(b.built_cnt, 0) < b.register_cnt
"""

#: One row per data cell centre of the surface rasters.
RASTER_CELLS_SQL = r"""
WITH tagged AS (
  SELECT CASE WHEN regexp_matches(path, '^/data/raster/gen3/r_([A-Za-z0-9_]+)\.tif$')
              THEN lower(regexp_extract(path, '^/data/raster/gen3/r_([A-Za-z0-9_]+)\.tif$', 1))
              ELSE lower(regexp_extract(path, '^/data/raster/gen2/r([A-Za-z0-9_]+)\.tif$', 1)) END AS tile_id,
         CAST(CASE WHEN regexp_matches(path, '^/data/raster/gen3/r_([A-Za-z0-9_]+)\.tif$') THEN 3 ELSE 2 END
              AS INTEGER) AS survey_version,
         x0, y0, cell_size, n_cols, cells
  FROM raster_blocks
  WHERE regexp_matches(path, '^/data/raster/gen3/r_([A-Za-z0-9_]+)\.tif$')
     OR regexp_matches(path, '^/data/raster/gen2/r([A-Za-z0-9_]+)\.tif$')),
cells AS (
  SELECT tile_id, survey_version, x0, y0, cell_size, n_cols,
         unnest(range(0, len(cells))) AS i, unnest(cells) AS v
  FROM tagged)
SELECT tile_id, survey_version,
       x0 + ((i % n_cols) + 0.5) * cell_size AS x,
       y0 - ((i // n_cols) + 0.5) * cell_size AS y,
       CAST(v AS DOUBLE) AS value
FROM cells
WHERE v IS NOT NULL AND NOT isnan(v) AND v != CAST(-3.4028235e38 AS FLOAT)
"""

#: One row of counts: newer files present and new among them, unreadable headers, advertised sheets and
#: sheets without a newer file.
SURVEY_INVENTORY_SQL = f"""
WITH catalog AS ({FILE_CATALOG_SQL}),
newer AS (SELECT * FROM catalog WHERE priority = 0),
is3 AS (SELECT lower(unit) AS tile_id, max(CASE WHEN survey_version = 3 THEN 1 ELSE 0 END) AS is3
        FROM survey_tiles GROUP BY 1),
hdr AS (
  SELECT c.path,
         octet_length(f.header) AS n,
         substr(hex(f.header), 1, 8) = '4C415346' AS signed,
         CASE WHEN octet_length(f.header) >= 94
              THEN ('0x' || substr(hex(f.header), 181, 2))::INTEGER
                   + 256 * ('0x' || substr(hex(f.header), 183, 2))::INTEGER END AS doy,
         CASE WHEN octet_length(f.header) >= 94
              THEN ('0x' || substr(hex(f.header), 185, 2))::INTEGER
                   + 256 * ('0x' || substr(hex(f.header), 187, 2))::INTEGER END AS yr
  FROM catalog c JOIN point_files f USING (path)),
bad AS (
  SELECT count(*) AS corrupt_files FROM hdr
  WHERE NOT coalesce(n >= 94 AND signed AND yr BETWEEN 1 AND 9999 AND doy >= 1
             AND doy <= CASE WHEN (yr % 4 = 0 AND yr % 100 <> 0) OR yr % 400 = 0 THEN 366 ELSE 365 END, false))
SELECT (SELECT count(*) FROM newer) AS newer_present,
       (SELECT count(*) FROM newer LEFT JOIN is3 USING (tile_id) WHERE coalesce(is3, 0) = 0) AS new_files,
       (SELECT corrupt_files FROM bad) AS corrupt_files,
       (SELECT count(*) FROM survey_tiles WHERE has_data) AS advertised,
       (SELECT count(*) FROM survey_tiles WHERE lower(unit) NOT IN (SELECT tile_id FROM newer)) AS older_needed
"""

#: Creation date, readability and point count of every catalogued file's LAS header.
LAS_HEADERS_SQL = f"""
WITH catalog AS ({FILE_CATALOG_SQL}),
h AS (
  SELECT c.path, c.tile_id, octet_length(f.header) AS n, substr(hex(f.header), 1, 8) = '4C415346' AS signed,
         CASE WHEN octet_length(f.header) >= 94
              THEN ('0x' || substr(hex(f.header), 181, 2))::INTEGER
                   + 256 * ('0x' || substr(hex(f.header), 183, 2))::INTEGER END AS doy,
         CASE WHEN octet_length(f.header) >= 94
              THEN ('0x' || substr(hex(f.header), 185, 2))::INTEGER
                   + 256 * ('0x' || substr(hex(f.header), 187, 2))::INTEGER END AS yr,
         CASE WHEN octet_length(f.header) >= 111
              THEN ('0x' || substr(hex(f.header), 215, 2))::BIGINT
                   + 256 * ('0x' || substr(hex(f.header), 217, 2))::BIGINT
                   + 65536 * ('0x' || substr(hex(f.header), 219, 2))::BIGINT
                   + 16777216 * ('0x' || substr(hex(f.header), 221, 2))::BIGINT END AS cnt
  FROM catalog c JOIN point_files f USING (path)),
r AS (
  SELECT *, coalesce(n >= 94 AND signed AND yr BETWEEN 1 AND 9999 AND doy >= 1
          AND doy <= CASE WHEN (yr % 4 = 0 AND yr % 100 <> 0) OR yr % 400 = 0 THEN 366 ELSE 365 END, false) AS ok
  FROM h)
SELECT path, tile_id,
       CASE WHEN ok THEN CAST(make_date(yr, 1, 1) + INTERVAL (doy - 1) DAY AS DATE) END AS file_date,
       NOT ok AS corrupt,
       CASE WHEN n >= 111 AND signed THEN cnt END AS point_count
FROM r
"""

#: Point and raster files that the index calls for and storage lacks.
PENDING_FILES_SQL = f"""
WITH interior AS ({INTERIOR_SHEETS_SQL}),
s AS (SELECT lower(unit) AS t, has_data FROM survey_tiles),
wanted AS (
  SELECT t AS tile_id, '/data/survey3/laz/C_' || upper(t) || '.LAZ' AS file_name, 'points' AS kind FROM s
  WHERE has_data
  UNION ALL
  SELECT t, '/data/survey2/merged/' || t || '.laz', 'points' FROM s
  UNION ALL
  SELECT tile_id, CASE WHEN survey_version = 3 THEN '/data/raster/gen3/r_' || tile_id || '.tif'
                       ELSE '/data/raster/gen2/r' || tile_id || '.tif' END, 'raster'
  FROM interior WHERE survey_version IN (2, 3))
SELECT DISTINCT ON (file_name) tile_id, file_name, kind FROM wanted
WHERE (kind = 'points' AND file_name NOT IN (SELECT path FROM point_files))
   OR (kind = 'raster' AND file_name NOT IN (SELECT path FROM raster_blocks))
"""

ORACLES: dict[str, str] = {
    "scan_file_catalog": FILE_CATALOG_SQL,
    "pick_priority_files": BEST_PRIORITY_FILES_SQL,
    "resolve_tile_files": TILE_FILES_SQL,
    "with_tile_edges": TILE_EDGES_SQL,
    "border_tiles": BORDER_SHEETS_SQL,
    "interior_tiles": INTERIOR_SHEETS_SQL,
    "route_tiles": ROUTES_SQL,
    "match_survey_tiles": MATCHED_SHEETS_SQL,
    "read_register": NORMALISED_REGISTER_SQL,
    "with_register_fields": REGISTER_FIELDS_SQL,
    "coverage_gaps": COVERAGE_GAPS_SQL,
    "read_raster_cells": RASTER_CELLS_SQL,
    "survey_inventory": SURVEY_INVENTORY_SQL,
    "scan_las_headers": LAS_HEADERS_SQL,
    "pending_tiles": PENDING_FILES_SQL,
}
