"""DuckDB reference SQL for the matching queries.

Queries that score names by code point are omitted because DuckDB compares strings by byte.
"""

from placeweave.queries import sql_parts as sql

_SAME_NAME = (
    f"{sql.normalize_name('a.name')} = nullif({sql.normalize_name('b.name')}, '')"
)

RADIUS_PAIRS = (
    f"WITH {sql.PLACE_ROWS}, {sql.matches()} SELECT * EXCLUDE (poi) FROM matches"
)

NEAREST_POIS = f"""
    WITH {sql.FEATURES}
    SELECT id,
           row_number() OVER (PARTITION BY id ORDER BY round(distance_m, 3), osm_id)::INT
               AS rank_no,
           osm_id, distance_m
    FROM (SELECT id, osm_id, min({sql.distance("a", "b")}) AS distance_m
          FROM (FROM released WHERE {sql.ON_MAP}) a,
               (FROM pois WHERE {sql.ON_MAP} AND osm_id IS NOT NULL) b
          GROUP BY ALL)
    QUALIFY rank_no <= 3"""

GOLDEN_VENUE_RECORDS = f"""
    WITH {sql.FEATURES},
    partners AS (
        SELECT a.id, first(b ORDER BY round(distance_m, 3), b.row_no) AS poi
        FROM {sql.pairs_within_radius("released", "pois", 50)}
        WHERE b.osm_id IS NOT NULL AND {_SAME_NAME} GROUP BY ALL)
    SELECT id, name, coalesce(nullif(category, ''), nullif(poi.amenity, '')) AS category,
           coalesce(poi.lat, lat) AS lat, coalesce(poi.lon, lon) AS lon, poi.osm_id,
           nullif(poi.osm_tags['phone'], '') AS phone,
           nullif(poi.osm_tags['website'], '') AS website,
           nullif(poi.osm_tags['opening_hours'], '') AS opening_hours
    FROM released LEFT JOIN partners USING (id)"""

BRIDGE_FIRST_CONFLATION = f"""
    WITH {sql.FEATURES},
    bridged AS (
        SELECT DISTINCT id, osm_type, osm_id, 'bridge' AS method
        FROM released JOIN bridge_links link ON link.gers_id = id
        JOIN pois USING (osm_type, osm_id)),
    linked AS (
        FROM bridged UNION
        SELECT a.id, b.osm_type, b.osm_id, 'radius' FROM {sql.pairs_within_radius("released", "pois", 50)}
        WHERE b.osm_type IS NOT NULL AND b.osm_id IS NOT NULL
          AND a.id NOT IN (SELECT id FROM bridged))
    SELECT id, osm_type, osm_id, coalesce(method, 'none') AS method
    FROM released LEFT JOIN linked USING (id)"""

BRIDGE_AUDIT = f"""
    WITH {sql.FEATURES}
    SELECT link.gers_id, link.osm_type, link.osm_id, min({sql.distance("a", "b")}) AS distance_m,
           CASE WHEN count(a.id) = 0 THEN 'place_missing'
                WHEN count(b.row_no) = 0 THEN 'poi_missing'
                WHEN distance_m IS NULL THEN 'no_position'
                WHEN distance_m > 50 THEN 'far' ELSE 'ok' END AS status
    FROM bridge_links link
    LEFT JOIN (FROM features WHERE {sql.CURRENT}) a ON a.id = link.gers_id
    LEFT JOIN pois b USING (osm_type, osm_id)
    GROUP BY 1, 2, 3"""

MATCH_COMPONENTS = f"""
    WITH RECURSIVE {sql.PLACE_ROWS}, {sql.matches()},
    links AS (SELECT DISTINCT a.gers_id, b.gers_id FROM matches a JOIN matches b USING (osm_id)),
    {sql.reachable(sql.PLACE_IDS, "FROM links")}
    SELECT node AS gers_id, min(member) AS component_id,
           count(DISTINCT member) AS place_count, count(DISTINCT osm_id) AS poi_count
    FROM reach LEFT JOIN matches ON member = gers_id GROUP BY node"""

DUPLICATE_PLACE_CLUSTERS = f"""
    WITH RECURSIVE {sql.PLACE_ROWS},
    links AS (
        SELECT a.gers_id, b.gers_id FROM {sql.pairs_within_radius("place_rows", "place_rows", 50)}
        WHERE a.gers_id != b.gers_id AND {_SAME_NAME}),
    {sql.reachable(sql.PLACE_IDS, "FROM links")}
    SELECT node AS gers_id, min(member) AS canonical_id, count(*) AS cluster_size
    FROM reach GROUP BY node"""

BRIDGE_LINK_REPAIRS = f"""
    WITH {sql.FEATURES},
    retired AS (
        FROM features
        WHERE {sql.IS_PLACE} AND {sql.EARLIER}
          AND id NOT IN (SELECT id FROM features WHERE {sql.CURRENT})
        QUALIFY release_id = max(release_id) OVER (PARTITION BY id)),
    successors AS (
        SELECT a.id, b.id AS new_id, distance_m FROM {sql.pairs_within_radius("retired", "released", 50)}
        WHERE {_SAME_NAME}
        QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY round(distance_m, 3), b.id) = 1)
    SELECT DISTINCT link.gers_id, osm_type, osm_id, release_id AS last_release, new_id, distance_m
    FROM retired LEFT JOIN successors USING (id) JOIN bridge_links link ON link.gers_id = id"""

COORDINATE_REPAIRS = f"""
    WITH given AS (SELECT DISTINCT lat AS y, lon AS x FROM places),
    readings AS (
        FROM (SELECT *, true AS in_order, y AS lat, if(x > 180, x - 360, x) AS lon FROM given
              UNION ALL SELECT *, false, x, if(y > 180, y - 360, y) FROM given)
        WHERE {sql.ON_MAP}),
    best AS (
        SELECT *, (SELECT count(*) FROM (FROM pois WHERE {sql.ON_MAP}) b
                   WHERE {sql.distance("a", "b")} <= 500) AS nearby_pois
        FROM readings a)
    SELECT gers_id, places.lat, places.lon, if(in_order, 'wrapped', 'swapped') AS repair,
           best.lat AS new_lat, best.lon AS new_lon, nearby_pois
    FROM places JOIN (FROM best QUALIFY row_number() OVER (
        PARTITION BY y, x ORDER BY nearby_pois DESC, in_order DESC) = 1) best
      ON places.lat = y AND places.lon = x
    WHERE best.lat != y OR best.lon != x"""

_MEDIAN = "median(if(abs({0}) < 1000, round({0}, 1), round({0}, -3)))"

SOURCE_OFFSET_BY_TILE = f"""
    WITH {sql.FEATURES},
    mapped AS (SELECT *, {sql.TILE} FROM released WHERE {sql.ON_MAP}),
    namesakes AS (
        SELECT a.id, b.row_no, {sql.distance("a", "b")} AS distance_m,
               radians(b.lat - a.lat) * 6371000 AS north,
               sin(radians(b.lon - a.lon)) * cos(radians(b.lat)) * 6371000 AS east
        FROM mapped a JOIN (FROM pois WHERE {sql.ON_MAP}) b ON {_SAME_NAME}
        QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY round(distance_m, 3), b.row_no) = 1),
    pairs AS (
        FROM namesakes
        QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY round(distance_m, 3), id) = 1)
    SELECT tile_lat, tile_lon, count(row_no) AS pair_count, {_MEDIAN.format("north")} AS north_m,
           {_MEDIAN.format("east")} AS east_m, {_MEDIAN.format("distance_m")} AS median_distance_m
    FROM mapped LEFT JOIN pairs USING (id) GROUP BY 1, 2"""
