"""DuckDB reference SQL for the spatial queries."""

from placeweave.queries import sql_parts as sql

_LON_BITS = "least(floor((lon + 180) / 360 * 2 ** 23), 2 ** 23 - 1)::BIGINT"
_LAT_BITS = "least(floor((lat + 90) / 180 * 2 ** 23), 2 ** 23 - 1)::BIGINT"
_GEOHASH = f"""CASE WHEN {sql.ON_MAP} THEN array_to_string([
        '0123456789bcdefghjkmnpqrstuvwxyz'[1 + list_sum([
            ((if(bit % 2 = 0, {_LON_BITS}, {_LAT_BITS}) >> (22 - bit // 2)) & 1) << (4 - bit % 5)
            FOR bit IN range(5 * letter, 5 * letter + 5)])::INT]
        FOR letter IN range(9)], '') END"""

TILE_MANIFEST = f"""
    WITH {sql.POINTS}
    SELECT {sql.TILE}, row_number() OVER (ORDER BY tile_lat, tile_lon)::INT AS tile_no,
           {sql.COUNT_BY_SOURCE},
           min(lat) AS south, min(lon) AS west, max(lat) AS north, max(lon) AS east
    FROM points GROUP BY 1, 2"""

POI_TILE_PARTITION = f"""
    SELECT DISTINCT row_no, greatest(least(y, 89), -90)::INT AS tile_lat,
           ((x + 540) % 360 - 180)::INT AS tile_lon, osm_id,
           tile_lat = least(floor(lat), 89) AND tile_lon = if(lon = 180, -180, floor(lon))
               AS is_home
    FROM (SELECT *, if(abs(lat) > 89.99, 180, 0.0005 / cos(radians(lat))) AS across
          FROM pois WHERE {sql.ON_MAP}),
         unnest([floor(lat - 0.0005), floor(lat + 0.0005)]) AS bands(y),
         unnest(generate_series(floor(lon - across)::INT, floor(lon + across)::INT)) AS steps(x)"""

ADAPTIVE_TILES = f"""
    WITH {sql.POINTS},
    loads AS (
        SELECT *, count(*) OVER (PARTITION BY depth, tile_x, tile_y) AS held
        FROM (SELECT point_no, is_place, depth::INT AS depth,
                     least(floor((lon + 180) / 360 * 2 ** depth), 2 ** depth - 1)::INT AS tile_x,
                     least(floor((lat + 90) / 180 * 2 ** depth), 2 ** depth - 1)::INT AS tile_y
              FROM (SELECT *, row_number() OVER () AS point_no FROM points),
                   range(21) AS depths(depth)))
    SELECT depth, tile_x, tile_y, {sql.COUNT_BY_SOURCE}
    FROM (FROM loads WHERE held <= 250 OR depth = 20
          QUALIFY depth = min(depth) OVER (PARTITION BY point_no))
    GROUP BY ALL"""

GEOHASH_ROLLUP = f"""
    WITH {sql.POINTS}
    SELECT left(finest, cell_length) AS geohash, cell_length, {sql.COUNT_BY_SOURCE}
    FROM (SELECT is_place, {_GEOHASH} AS finest FROM points),
         unnest([2, 3, 4, 5, 6]) AS lengths(cell_length)
    GROUP BY ALL"""

SPATIALLY_ORDERED_STORE = (
    f"SELECT gers_id, lat, lon, name, {_GEOHASH} AS geohash FROM places"
)

_ADJACENT = (
    "abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) IN (0, 1, 71999)"
)
DENSITY_HOTSPOTS = f"""
    WITH cells AS (
        SELECT floor(lat * 200)::INT AS cell_y,
               if(floor(lon * 200) = 36000, -36000, floor(lon * 200))::INT AS cell_x,
               count(DISTINCT osm_id) AS poi_count
        FROM pois WHERE osm_id IS NOT NULL AND {sql.ON_MAP} GROUP BY ALL),
    rings AS (
        SELECT a.*, sum(b.poi_count)::BIGINT AS ring_count
        FROM cells a JOIN cells b ON {_ADJACENT} GROUP BY ALL)
    SELECT a.* FROM rings a JOIN rings b ON {_ADJACENT}
    WHERE a.ring_count >= 10 GROUP BY 1, 2, 3, 4 HAVING a.ring_count >= max(b.ring_count)"""

_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_INSIDE = "lat BETWEEN south AND north AND lon BETWEEN west AND east"
REGION_SAMPLE_COUNTS = f"""
    WITH texts AS (
        SELECT region_id, [{sql.strip("part")} FOR part IN string_split(bbox_text, ',')] AS parts,
               len(parts) = 4
                   AND list_bool_and([regexp_full_match(part, '{_NUMBER}') FOR part IN parts])
                   AS well_formed,
               if(well_formed, parts, ['37.2', '-122.52', '37.82', '-122.35'])::DOUBLE[] AS box
        FROM extract_regions),
    regions AS (
        SELECT region_id,
               CASE WHEN well_formed IS NOT TRUE THEN 'default'
                    WHEN box[1] > box[3] OR box[2] > box[4] THEN 'invalid' ELSE 'ok' END AS status,
               box[1] AS south, box[2] AS west, box[3] AS north, box[4] AS east
        FROM texts)
    SELECT *,
           if(status = 'invalid', NULL, (SELECT count(*) FROM places WHERE {_INSIDE}))
               AS place_rows,
           if(status = 'invalid', NULL, (SELECT count(*) FROM pois WHERE {_INSIDE})) AS poi_rows
    FROM regions"""

DIVISION_ASSIGNMENT = f"""
    WITH {sql.FEATURES},
    areas AS (
        SELECT id AS area_id, name AS area_name, bbox.*,
               (bbox.xmax - bbox.xmin + if(bbox.xmin > bbox.xmax, 360, 0))
                   * (bbox.ymax - bbox.ymin) AS size
        FROM features
        WHERE {sql.CURRENT} AND theme = 'divisions' AND feature_type = 'division_area'
          AND isfinite(lat + lon))
    SELECT id, count(area_id) AS area_count, first(area_id ORDER BY size, area_id) AS division_id,
           first(area_name ORDER BY size, area_id) AS division_name
    FROM released LEFT JOIN areas
      ON isfinite(lat + lon) AND lat BETWEEN ymin AND ymax
     AND if(xmin > xmax, lon >= xmin OR lon <= xmax, lon BETWEEN xmin AND xmax)
    GROUP BY id"""

CITY_FILL_PROPAGATION = f"""
    WITH RECURSIVE {sql.FEATURES},
    links AS (SELECT a.id AS source, b.id AS target FROM {sql.pairs_within_radius("released", "released", 100)}),
    filled(id, city, hops) USING KEY (id) AS (
        SELECT id, {sql.strip("city")} AS known, 0 FROM released WHERE known != ''
        UNION ALL
        SELECT target, min(city), min(hops) + 1 FROM filled JOIN links ON id = source
        WHERE target NOT IN (SELECT id FROM recurring.filled) GROUP BY target)
    SELECT id, filled.city, hops FROM released LEFT JOIN filled USING (id)"""

POI_DENSITY_CLUSTERS = f"""
    WITH RECURSIVE firsts AS (
        FROM pois WHERE osm_id IS NOT NULL AND {sql.ON_MAP}
        QUALIFY row_no = min(row_no) OVER (PARTITION BY osm_id)),
    near AS (SELECT a.osm_id, b.osm_id AS other FROM {sql.pairs_within_radius("firsts", "firsts", 50)}),
    cores AS (SELECT osm_id FROM near GROUP BY ALL HAVING count(*) > 4),
    links AS (FROM near WHERE osm_id IN (FROM cores) AND other IN (FROM cores)),
    {sql.reachable("FROM cores", "FROM links")}
    SELECT osm_id,
           CASE WHEN count(*) > 4 THEN 'core' WHEN count(smallest) > 0 THEN 'border'
                ELSE 'noise' END AS point_role,
           min(smallest) AS cluster_id, count(*) - 1 AS neighbour_count
    FROM near
    LEFT JOIN (SELECT node, min(member) AS smallest FROM reach GROUP BY ALL) ON node = other
    GROUP BY osm_id"""
