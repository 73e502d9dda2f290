"""DuckDB reference SQL for the ingest queries."""

from placeweave.queries import sql_parts as sql
from placeweave.sources.responses import RETAINED_TAGS

RELEASE_THEME_SAMPLE = f"""
    WITH {sql.FEATURES}
    SELECT id AS gers_id, theme, lat, lon, name, category, city FROM features
    WHERE {sql.CURRENT} AND {sql.IS_SAMPLED} AND {sql.IN_DEFAULT_BOX}"""

RELEASE_TYPE_CATALOG = f"""
    WITH {sql.FEATURES}
    SELECT theme, feature_type, {sql.IS_SAMPLED} AS is_default, count(*) AS feature_count,
           count(*) FILTER (inside) AS sample_count,
           min(lat) FILTER (inside) AS south, min(lon) FILTER (inside) AS west,
           max(lat) FILTER (inside) AS north, max(lon) FILTER (inside) AS east
    FROM (SELECT *, {sql.IN_DEFAULT_BOX} AS inside FROM features)
    WHERE {sql.CURRENT} AND theme IN ('places', 'divisions', 'base') GROUP BY 1, 2"""

PLACE_FILE_SAMPLE = (
    f"SELECT * REPLACE ('places' AS theme) FROM places WHERE {sql.IN_DEFAULT_BOX}"
)

POI_RESPONSE_INGEST = f"""
    WITH {sql.ELEMENTS}
    SELECT response_id, element_no, osm_id, osm_type, lat, lon, amenity AS category, amenity,
           tags['shop'] AS shop, tags['leisure'] AS leisure, tags['tourism'] AS tourism,
           tags['name'] AS name, tags['cuisine'] AS cuisine, dog_friendly,
           map_from_entries(nullif(list_filter(
               map_entries(tags), lambda tag: tag.key IN {RETAINED_TAGS} AND tag.value != ''), []))
               AS osm_tags
    FROM elements"""

POI_EXTRACT = """
    SELECT row_no, osm_id, lat, lon, amenity, cuisine, dog_friendly, osm_tags, raw_tags FROM pois"""

POI_TAG_SELECT = f"""
    SELECT row_no, osm_type, osm_id, lat, lon,
           list_filter(['amenity', 'shop', 'leisure', 'tourism'],
                       lambda key: key IN map_keys(osm_tags)) AS poi_keys
    FROM pois WHERE osm_type IN ('node', 'way') AND len(poi_keys) > 0 AND {sql.IN_CONTINENT}"""

STANDARDIZED_PLACES = f"""
    WITH {sql.PLACE_ROWS}
    SELECT * REPLACE (coalesce(city, '') AS city, coalesce(theme, '') AS theme) FROM place_rows"""

STANDARDIZED_POIS = f"""
    SELECT row_no, osm_id, lat, lon, amenity, cuisine,
           {sql.parse_boolean("dog_friendly")} AS dog_friendly
    FROM pois"""

INPUT_QUARANTINE = f"""
    SELECT *, list_filter([
        if(coalesce({sql.strip("record_id")}, '') = '', 'missing_id', NULL),
        if({sql.is_missing("lat")} OR {sql.is_missing("lon")}, 'missing_coordinate', NULL),
        if(abs(lat) > 90 AND NOT {sql.is_missing("lat")}
           OR abs(lon) > 180 AND NOT {sql.is_missing("lon")}, 'out_of_range', NULL),
        if(lat = 0 AND lon = 0, 'zero_point', NULL)], lambda reason: reason IS NOT NULL) AS reasons
    FROM (SELECT 'places' AS source_table, gers_id AS record_id, lat, lon FROM places
          UNION ALL SELECT 'pois', osm_id::VARCHAR, lat, lon FROM pois)
    WHERE len(reasons) > 0"""

RESPONSE_REFETCH_PLAN = f"""
    WITH {sql.ELEMENTS}
    SELECT *, CASE WHEN good_response_id IS NULL THEN 'missing'
                   WHEN good_fetched_at + INTERVAL 24 HOURS > (SELECT max(fetched_at) FROM bodies)
                   THEN 'fresh' ELSE 'expired' END AS status
    FROM (SELECT south, west, north, east, count(*) AS response_count,
                 last(response_id ORDER BY fetched_at, response_id) FILTER (len(items) > 0)
                     AS good_response_id,
                 max(fetched_at) FILTER (len(items) > 0) AS good_fetched_at
          FROM bodies GROUP BY ALL)"""

THEME_SAMPLE_LIMIT = f"""
    WITH {sql.FEATURES}
    SELECT id AS gers_id, theme, lat, lon FROM features
    WHERE {sql.CURRENT} AND {sql.IS_SAMPLED} AND {sql.ON_MAP}
    QUALIFY row_number() OVER (PARTITION BY theme ORDER BY id) <= 10000"""

STRATIFIED_PLACE_SAMPLE = f"""
    WITH {sql.FEATURES}
    SELECT *, count(*) OVER tile / ceil(count(*) OVER tile / 10) AS sample_weight
    FROM (SELECT id, {sql.TILE} FROM released WHERE {sql.ON_MAP})
    WINDOW tile AS (PARTITION BY tile_lat, tile_lon)
    QUALIFY row_number() OVER (tile ORDER BY sha256(id)) <= ceil(count(*) OVER tile / 10)"""
