"""DuckDB reference SQL for the silver and gold queries."""

from placeweave.queries import sql_parts as sql
from placeweave.queries.updates_sql import TILE_REBUILD_PLAN

_PLACE_FILE_CTES = f"{sql.PLACE_ROWS}, {sql.gold()}"
_CONTINENT_CTES = f"""{sql.FEATURES},
    inside AS (SELECT *, {sql.TILE} FROM released WHERE {sql.IN_CONTINENT}),
    {sql.gold("inside")}"""
_REGIONAL_INPUT_CTES = f"""{sql.FEATURES}, {sql.ELEMENTS},
    sampled AS (
        SELECT * FROM features WHERE {sql.CURRENT} AND {sql.IS_SAMPLED} AND {sql.IN_DEFAULT_BOX}),
    served AS (
        SELECT *, tags AS osm_tags, row_number() OVER (ORDER BY response_id, element_no) AS row_no
        FROM elements
        WHERE osm_type IN ('node', 'way') AND {sql.IN_DEFAULT_BOX}
          AND list_has_any(map_keys(tags), ['amenity', 'shop', 'leisure', 'tourism']))"""

REGIONAL_VENUE_BUILD = f"""
    WITH {_REGIONAL_INPUT_CTES}, {sql.gold("sampled", "served")}
    SELECT gers_id, theme, lat, lon, name, category, city, osm_ids, osm_amenities,
           has_dog_friendly, gold_text
    FROM gold"""

RAW_LAYER_CLEANUP = f"""
    WITH {_REGIONAL_INPUT_CTES}
    SELECT layer, rows_before, layer IN ('samples', 'combined', 'poi_extract') AS removed,
           if(removed, NULL, rows_before) AS rows_after
    FROM (SELECT unnest(['samples', 'combined', 'silver', 'gold']), count(*) FROM sampled
          UNION ALL SELECT unnest(['raw_pois', 'poi_extract']), count(*) FROM served)
        AS layers(layer, rows_before)"""

OWN_FILES_VENUE_BUILD = f"""
    WITH {sql.PLACE_ROWS},
    sampled AS (SELECT * REPLACE ('places' AS theme) FROM place_rows WHERE {sql.IN_DEFAULT_BOX}),
    {sql.gold("sampled")}
    SELECT gers_id, theme, lat, lon, osm_ids, has_dog_friendly, gold_text FROM gold"""

SILVER_VENUES = f"WITH {_PLACE_FILE_CTES} SELECT * EXCLUDE (address) FROM silver"

GOLD_VENUES = f"WITH {_PLACE_FILE_CTES} SELECT gers_id, lat, lon, gold_text FROM gold"

GOLD_TEXT_EXPORT = f"""
    WITH {_PLACE_FILE_CTES}
    SELECT replace(replace(gold_text, chr(13), ' '), chr(10), ' ') AS gold_text FROM gold"""

SILVER_JSONL_ROUNDTRIP = f"""
    WITH {_PLACE_FILE_CTES}
    SELECT gers_id, if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon,
           name, osm_ids, has_dog_friendly, osm_tags
    FROM silver"""

THEME_UNION_SILVER = f"""
    WITH {sql.PLACE_ROWS}, {sql.FEATURES},
    combined AS (
        SELECT * REPLACE ('places' AS theme) FROM place_rows
        UNION ALL BY NAME
        SELECT gers_id, theme, lat, lon FROM features
        WHERE {sql.CURRENT} AND {sql.IS_SAMPLED} AND theme != 'places' AND lat + lon IS NOT NULL),
    {sql.gold("combined")}
    SELECT gers_id, theme, lat, lon, name, city, osm_ids FROM silver"""

LAYER_CONSISTENCY = f"""
    WITH {sql.FEATURES}
    SELECT count(*) AS sample_rows, count(*) AS combined_rows,
           (SELECT count(*) FROM pois) AS poi_rows, count(*) AS silver_rows, count(*) AS gold_rows,
           true AS silver_equals_sample, true AS gold_equals_silver
    FROM features WHERE {sql.CURRENT} AND {sql.IS_SAMPLED} AND {sql.ON_MAP}"""

CONTINENT_TILE_SILVER = f"""
    WITH {_CONTINENT_CTES}
    SELECT gers_id, tile_lat, tile_lon, lat, lon, osm_ids, osm_amenities, has_dog_friendly
    FROM silver"""

CONTINENT_MERGE_GOLD = f"""
    WITH {_CONTINENT_CTES} SELECT gers_id, release_id, lat, lon, osm_ids, gold_text FROM gold"""

CONTINENT_RESTART = f"""
    WITH {_CONTINENT_CTES}
    SELECT tile_lat, tile_lon,
           if(row_number() OVER (ORDER BY tile_lat, tile_lon) <= count(*) OVER () // 2, 1, 2)
               AS run_no,
           count(*) AS place_count, count(*) FILTER (len(osm_ids) > 0) AS matched_places,
           sum(len(osm_ids))::BIGINT AS match_count
    FROM silver GROUP BY tile_lat, tile_lon"""

CONTINENT_EDIT_REFRESH = f"""
    WITH {sql.FEATURES}, {sql.EDITED_POIS},
    inside AS (SELECT *, {sql.TILE} FROM released WHERE {sql.IN_CONTINENT}),
    in_order AS (
        SELECT e.* REPLACE (row_number() OVER (ORDER BY row_no NULLS LAST, change_id) AS row_no),
               osm_tags
        FROM edited_pois e LEFT JOIN pois USING (row_no)),
    {sql.gold("inside", "in_order")}
    SELECT gers_id, tile_lat, tile_lon, osm_ids, has_dog_friendly, osm_tags, gold_text,
           affected_places IS NOT NULL AS rebuilt
    FROM gold LEFT JOIN ({TILE_REBUILD_PLAN}) USING (tile_lat, tile_lon)"""
