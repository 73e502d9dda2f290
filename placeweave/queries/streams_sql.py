"""DuckDB reference SQL for the streaming queries' final results, computed over the full input."""

from placeweave.queries import sql_parts as sql

_EDITS = f"edits AS (SELECT DISTINCT *, {sql.TILE} FROM poi_changes WHERE {sql.ON_MAP})"
_SIX_HOURS = 6 * 3600 * 10**6

STREAM_RESPONSE_INGEST = f"""
    WITH {sql.ELEMENTS}
    SELECT osm_type, osm_id, lat, lon, tags['name'] AS name, amenity,
           count(*) OVER element AS sightings, min(fetched_at) OVER element AS first_seen,
           fetched_at AS last_seen
    FROM elements WINDOW element AS (PARTITION BY osm_type, osm_id)
    QUALIFY row_number() OVER (element ORDER BY fetched_at, response_id, element_no) = sightings"""

STREAM_STALE_RESPONSES = """
    SELECT DISTINCT response_id, change_id, osm_id, fetched_at, edited_at
    FROM map_responses, poi_changes
    WHERE lat BETWEEN south AND north AND lon BETWEEN west AND east
      AND edited_at > fetched_at AND edited_at < fetched_at + INTERVAL 24 HOURS"""

STREAM_PLACE_ENRICH = f"""
    WITH {sql.PLACE_ROWS},
    arrivals AS (
        SELECT * REPLACE (row_number() OVER () AS gers_id), gers_id AS place_id FROM place_rows),
    {sql.gold("arrivals")}
    SELECT place_id AS gers_id, lat, lon, osm_ids, osm_amenities, has_dog_friendly FROM silver"""

STREAM_SILVER_UPSERT = f"""
    WITH {sql.PLACE_ROWS}, {sql.EDITED_POIS}
    SELECT gers_id, list_sort(list_distinct(list(b.osm_id))) AS osm_ids,
           bool_or({sql.parse_boolean("b.dog_friendly")}) AS has_dog_friendly
    FROM {sql.PLACE_IDS} LEFT JOIN {sql.pairs_within_radius("place_rows", "edited_pois", 50)}
      ON gers_id = a.gers_id AND b.osm_id IS NOT NULL
    GROUP BY gers_id"""

STREAM_CHANGE_DEDUP = """
    SELECT DISTINCT change_id, osm_type, osm_id, change_kind, edited_at,
           floor((epoch_us(received_at) - epoch_us(edited_at)) / 1e6)::BIGINT AS delay_seconds,
           if(received_at > edited_at + INTERVAL 24 HOURS, 'late', 'on_time') AS route
    FROM poi_changes"""

STREAM_TILE_EDIT_RATES = f"""
    WITH {_EDITS}
    SELECT tile_lat, tile_lon,
           make_timestamptz((epoch_us(edited_at) // {_SIX_HOURS} - back) * {_SIX_HOURS})
               AS window_start,
           count(*) AS change_count, count(*) FILTER (change_kind = 'create') AS create_count,
           max(edited_at) AS last_edit
    FROM edits, range(4) AS steps(back) GROUP BY ALL"""

STREAM_TILE_EDIT_BURSTS = f"""
    WITH {_EDITS},
    pauses AS (
        SELECT *, edited_at > INTERVAL 30 MINUTES + lag(edited_at) OVER (
            PARTITION BY tile_lat, tile_lon ORDER BY edited_at) AS is_start FROM edits)
    SELECT tile_lat, tile_lon, min(edited_at) AS first_edit, max(edited_at) AS last_edit,
           count(*) AS change_count
    FROM (SELECT *, count(*) FILTER (is_start) OVER (
              PARTITION BY tile_lat, tile_lon ORDER BY edited_at) AS burst_no FROM pauses)
    GROUP BY tile_lat, tile_lon, burst_no"""

STREAM_POI_MOVES = f"""
    WITH kept AS (
        FROM poi_changes QUALIFY row_number() OVER (
            PARTITION BY osm_type, osm_id, osm_version ORDER BY change_id DESC) = 1),
    moves AS (
        SELECT b.osm_type, b.osm_id, b.osm_version, {sql.distance("a", "b")} AS move_m
        FROM (SELECT b, lag(b) OVER (PARTITION BY osm_type, osm_id ORDER BY osm_version) AS a
              FROM kept b WHERE change_kind != 'delete' AND isfinite(lat + lon)))
    SELECT osm_type, osm_id, count(*) AS version_count, max(osm_version) AS last_version,
           arg_max(change_kind, osm_version) = 'delete' AS is_deleted,
           count(*) FILTER (move_m > 50) AS far_moves, max(move_m) AS max_move_m
    FROM kept LEFT JOIN moves USING (osm_type, osm_id, osm_version) GROUP BY ALL"""
