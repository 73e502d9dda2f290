"""Shared SQL fragments for the DuckDB reference queries.

The queries favour readability over performance: they cross join places with POIs.
"""

from __future__ import annotations

CURRENT = "release_id = '2026-01-21.0'"
PREVIOUS = "release_id = '2025-12-17.0'"
EARLIER = "release_id < '2026-01-21.0'"
IS_PLACE = "theme = 'places' AND feature_type = 'place'"
IS_SAMPLED = "theme || '/' || feature_type IN ('places/place', 'divisions/division', 'base/bathymetry')"
# DuckDB skips range filters already satisfied by file statistics, which do not account for NaN.
_INSIDE = "isfinite(lat + lon) AND lat BETWEEN {} AND {} AND lon BETWEEN {} AND {}"
ON_MAP = _INSIDE.format(-90, 90, -180, 180)
IN_DEFAULT_BOX = _INSIDE.format(37.2, 37.82, -122.52, -122.35)
IN_CONTINENT = _INSIDE.format(5, 84, -170, -50)
TILE = "floor(lat)::INT AS tile_lat, floor(lon)::INT AS tile_lon"

_SPACE = r"[\t-\r\x{85}\pZ]"


def strip(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def collapse_whitespace(expr: str) -> str:
    """Return SQL that collapses consecutive whitespace into a single space."""
    return f"regexp_replace({expr}, '{_SPACE}+', ' ', 'g')"


def normalize_name(expr: str) -> str:
    """Return SQL that lowercases a name and normalizes its whitespace for comparison."""
    return f"trim({collapse_whitespace(f'lower({expr})')}, ' ')"


def normalize_id(expr: str) -> str:
    """Return SQL that trims and uppercases a place ID, expanding sharp s since DuckDB does not."""
    return f"upper(replace({strip(expr)}, 'ß', 'ss'))"


def parse_boolean(expr: str) -> str:
    """Return SQL that parses a free-text flag as a boolean, defaulting to false."""
    return f"coalesce(lower({strip(expr)}) IN ('1', 'true', 'yes', 'y'), false)"


def is_missing(expr: str) -> str:
    """Return a null-or-NaN check. Avoids ``isnan``, which DuckDB evaluates from file statistics."""
    return f"coalesce({expr}::VARCHAR LIKE '%nan', true)"


def distance(a: str, b: str) -> str:
    """Return SQL for the haversine distance in metres; null unless both points are finite."""
    return f"""CASE WHEN isfinite({a}.lat + {a}.lon + {b}.lat + {b}.lon) THEN
        2 * 6371000 * asin(sqrt(least(1, greatest(0,
            sin(radians({b}.lat - {a}.lat) / 2) ** 2
            + cos(radians({a}.lat)) * cos(radians({b}.lat))
              * sin(radians({b}.lon - {a}.lon) / 2) ** 2)))) END"""


def pairs_within_radius(left: str, right: str, radius_m: float) -> str:
    """Return a subquery of row pairs (``a``, ``b``) within the radius, with ``distance_m``."""
    return f"""(
        SELECT a, b, {distance("a", "b")} AS distance_m FROM {left} a, {right} b
        WHERE distance_m <= {radius_m})"""


def matches(
    radius_m: float = 50, places: str = "place_rows", pois: str = "pois"
) -> str:
    """Return the ``matches`` CTE: place-POI pairs, each with its first matching row as ``poi``."""
    return f"""matches AS (
        SELECT a.gers_id, b.osm_id, min(b.row_no) AS row_no, min(distance_m) AS distance_m,
               first(b ORDER BY b.row_no) AS poi
        FROM {pairs_within_radius(places, pois, radius_m)}
        WHERE a.gers_id IS NOT NULL AND b.osm_id IS NOT NULL
        GROUP BY ALL)"""


def gold(places: str = "place_rows", pois: str = "pois") -> str:
    """Return the ``matches``, ``tag_lists``, ``silver`` and ``gold`` CTEs for normalized places."""
    category_label = collapse_whitespace(
        "if(theme = '', '', theme || ' ') || coalesce(category, '')"
    )
    amenities = "array_to_string(list_filter(osm_amenities, lambda a: a != ''), ', ')"
    return f"""{matches(50, places, pois)},
    tag_lists AS (
        SELECT gers_id, tag_key, list(tag_value ORDER BY row_no) AS tag_values,
               sum(pois)::BIGINT AS poi_count
        FROM (SELECT gers_id, tag.key AS tag_key, tag.value AS tag_value,
                     min(row_no) AS row_no, count(*) AS pois
              FROM (SELECT gers_id, row_no, unnest(map_entries(poi.osm_tags)) AS tag FROM matches)
              WHERE tag.value IS NOT NULL GROUP BY ALL)
        GROUP BY ALL),
    silver AS (
        SELECT p.* REPLACE (coalesce(city, '') AS city, coalesce(theme, '') AS theme),
               coalesce(ids, []) AS osm_ids, coalesce(amenities, []) AS osm_amenities,
               coalesce(dogs, false) AS has_dog_friendly, osm_tags
        FROM {places} p
        LEFT JOIN (
            SELECT gers_id, list(osm_id ORDER BY row_no) AS ids,
                   list(poi.amenity ORDER BY row_no) FILTER (poi.amenity IS NOT NULL) AS amenities,
                   bool_or({parse_boolean("poi.dog_friendly::VARCHAR")}) AS dogs
            FROM matches GROUP BY ALL) USING (gers_id)
        LEFT JOIN (
            SELECT gers_id, map_from_entries(list((tag_key, tag_values))) AS osm_tags
            FROM tag_lists GROUP BY ALL) USING (gers_id)),
    gold AS (
        SELECT *, concat(
            name, ' is a ', {category_label}, ' in ' || nullif({strip("city")}, ''), '. It ',
            'features ' || nullif({amenities}, '') || ' and ',
            'is located at (', {_format_coordinate("lat")}, ', ', {_format_coordinate("lon")}, ').') AS gold_text
        FROM silver)"""


def reachable(nodes: str, edges: str) -> str:
    """Return the recursive ``reach`` CTE, pairing each ``node`` with every reachable ``member``."""
    return f"""reach(node, member) AS (
        SELECT node, node FROM ({nodes}) AS nodes(node)
        UNION
        SELECT node, target FROM reach
        JOIN ({edges}) AS edges(source, target) ON member = source)"""


def _format_coordinate(column: str) -> str:
    value_or_zero = f"if({is_missing(column)}, 0, {column})"
    return f"""if(isinf({column}), {column}::VARCHAR,
        printf('%.5f', round_even({value_or_zero} * 1e5, 0) / 1e5))"""


PLACE_ROWS = f"place_rows AS (SELECT * REPLACE ({normalize_id('gers_id')} AS gers_id) FROM places)"
PLACE_IDS = "(SELECT DISTINCT gers_id FROM place_rows WHERE gers_id IS NOT NULL)"

FEATURES = f"""features AS (
        SELECT *, upper(id) AS gers_id,
               (bbox.ymin + bbox.ymax) / 2 AS lat, (bbox.xmin + bbox.xmax) / 2 AS lon
        FROM release_features),
    released AS (SELECT * FROM features WHERE {CURRENT} AND {IS_PLACE})"""

POINTS = f"""points AS (
        SELECT * FROM (SELECT lat, lon, true AS is_place FROM places
                       UNION ALL SELECT lat, lon, false FROM pois)
        WHERE {ON_MAP})"""
COUNT_BY_SOURCE = "count(*) FILTER (is_place) AS place_rows, count(*) FILTER (NOT is_place) AS poi_rows"

ELEMENTS = """bodies AS (
        SELECT *, CASE WHEN json_valid(body) THEN from_json(body -> 'elements', '[{
            "type": "VARCHAR", "id": "BIGINT", "lat": "DOUBLE", "lon": "DOUBLE",
            "center": {"lat": "DOUBLE", "lon": "DOUBLE"}, "tags": "MAP(VARCHAR, VARCHAR)"}]')
        END AS items FROM map_responses),
    elements AS (
        SELECT response_id, fetched_at, element_no, e.id AS osm_id, e.type AS osm_type, e.tags,
               if(e.lat + e.lon IS NULL, e.center.lat, e.lat) AS lat,
               if(e.lat + e.lon IS NULL, e.center.lon, e.lon) AS lon,
               coalesce(nullif(e.tags['amenity'], ''), nullif(e.tags['shop'], ''),
                        nullif(e.tags['leisure'], ''), nullif(e.tags['tourism'], '')) AS amenity,
               lower(coalesce(nullif(e.tags['dog_friendly'], ''), nullif(e.tags['dogs'], '')))
                   IN ('yes', 'true', '1') AS dog_friendly
        FROM (SELECT response_id, fetched_at, unnest(items) AS e,
                     (generate_subscripts(items, 1) - 1)::INT AS element_no FROM bodies)
        WHERE lat + lon IS NOT NULL)"""

EDITED_POIS = """winners AS (
        SELECT * FROM poi_changes QUALIFY row_number() OVER (
            PARTITION BY osm_type, osm_id ORDER BY osm_version DESC, change_id DESC) = 1),
    edited_pois AS (
        SELECT osm_type, osm_id, lat, lon, amenity, name, dog_friendly, row_no, NULL AS change_id
        FROM pois ANTI JOIN winners USING (osm_type, osm_id)
        UNION ALL
        SELECT osm_type, osm_id, lat, lon, amenity, name, dog_friendly, NULL, change_id
        FROM winners WHERE change_kind != 'delete')"""
