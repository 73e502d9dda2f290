"""DuckDB reference SQL for the report queries with exact results."""

from placeweave.queries import sql_parts as sql

_MATCHES = f"{sql.PLACE_ROWS}, {sql.matches()}"
_RADII = "unnest([10, 25, 50, 100, 500]) AS radii(radius_m)"

INPUT_PROFILE = f"""
    WITH {sql.PLACE_ROWS}
    FROM (SELECT count(*) AS place_rows, count(DISTINCT gers_id) AS distinct_gers_ids
          FROM place_rows),
         (SELECT count(*) AS poi_rows, count(DISTINCT osm_id) AS distinct_osm_ids FROM pois)"""

DUPLICATE_PLACE_IDS = f"""
    WITH {sql.PLACE_ROWS}
    FROM (SELECT {sql.normalize_id("gers_id")} AS gers_id, count(*) AS row_count,
                 count(DISTINCT gers_id) AS spellings, count(DISTINCT name) AS name_count,
                 count(DISTINCT (lat, lon)) FILTER (isfinite(lat + lon)) AS position_count
          FROM places GROUP BY 1 HAVING row_count > 1)
    JOIN (SELECT gers_id, max({sql.distance("a", "b")}) AS spread_m
          FROM place_rows a JOIN place_rows b USING (gers_id) GROUP BY 1) USING (gers_id)"""

POI_ID_CONFLICTS = """
    SELECT osm_id, count(*) AS row_count, min(row_no) AS first_row_no,
           count(DISTINCT (lat, lon, amenity, name, dog_friendly)) AS state_count,
           CASE WHEN count(DISTINCT osm_type) > 1 THEN 'type_clash'
                WHEN state_count > 1 THEN 'conflict' ELSE 'copy' END AS verdict
    FROM pois WHERE osm_id IS NOT NULL GROUP BY osm_id HAVING row_count > 1"""

COVERAGE_REPORT = f"""
    WITH {_MATCHES}
    SELECT count(*) AS place_rows, count(*) FILTER (found > 0) AS matched_rows,
           coalesce(100 * matched_rows / nullif(count(*), 0), 0) AS matched_pct,
           avg(found) AS mean_matches, quantile_cont(found, 0.5) AS p50,
           quantile_cont(found, 0.9) AS p90, quantile_cont(found, 0.99) AS p99,
           max(found) AS max_matches, (SELECT count(DISTINCT osm_id) FROM matches) AS matched_pois
    FROM (SELECT (SELECT count(*) FROM matches WHERE gers_id = place.gers_id) AS found
          FROM place_rows place)"""

COVERAGE_BY_CITY_CATEGORY = f"""
    WITH {_MATCHES}
    SELECT ['city_category', 'city', NULL, 'all'][grouping(city, category) + 1] AS grain,
           city, category, count(*) AS place_rows, count(dogs) AS matched_rows,
           count(*) FILTER (dogs) AS dog_friendly_rows,
           coalesce(100 * matched_rows / nullif(count(*), 0), 0) AS matched_pct
    FROM (SELECT gers_id, coalesce({sql.strip("city")}, '') AS city,
                 coalesce(category, '') AS category FROM place_rows)
    LEFT JOIN (SELECT gers_id, bool_or({sql.parse_boolean("poi.dog_friendly")}) AS dogs
               FROM matches GROUP BY ALL) USING (gers_id)
    GROUP BY ROLLUP (city, category)"""

TOP_AMENITIES = f"""
    WITH {_MATCHES}
    SELECT row_number() OVER (ORDER BY mentions DESC, amenity)::INT AS rank_no, *
    FROM (SELECT poi.amenity, count(*) AS mentions FROM place_rows JOIN matches USING (gers_id)
          WHERE poi.amenity != '' GROUP BY ALL)
    QUALIFY rank_no <= 10"""

UNMATCHED_POIS = f"""
    WITH {_MATCHES}
    SELECT osm_id, row_no, lat, lon, amenity, name FROM pois ANTI JOIN matches USING (osm_id)
    WHERE osm_id IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY osm_id)"""

RADIUS_SWEEP = f"""
    WITH {sql.PLACE_ROWS}, {sql.matches(500)}
    SELECT radius_m, count(osm_id) AS pair_count, count(DISTINCT gers_id) AS matched_places,
           count(DISTINCT gers_id) FILTER (found > 1) AS ambiguous_places,
           count(DISTINCT osm_id) AS matched_pois
    FROM (SELECT radius_m, gers_id, osm_id, count(*) OVER (PARTITION BY radius_m, gers_id) AS found
          FROM {_RADII} LEFT JOIN matches ON distance_m <= radius_m)
    GROUP BY ALL"""

NEIGHBOURHOOD_PROFILE = f"""
    WITH {sql.PLACE_ROWS}, {sql.matches(500)},
    around AS (
        SELECT gers_id, osm_id, nullif(poi.amenity, '') AS amenity, poi.dog_friendly,
               count(*) OVER (PARTITION BY gers_id, poi.amenity) AS alike FROM matches)
    SELECT gers_id, count(osm_id) AS poi_count,
           count(*) FILTER ({sql.parse_boolean("dog_friendly")}) AS dog_friendly_count,
           count(DISTINCT amenity) AS amenity_kinds,
           any_value(amenity ORDER BY alike DESC, amenity) AS top_amenity
    FROM {sql.PLACE_IDS} LEFT JOIN around USING (gers_id) GROUP BY ALL"""

MATCH_QUALITY_BY_RADIUS = f"""
    WITH {sql.PLACE_ROWS}, {sql.matches(500)},
    judged AS (
        SELECT truth, coalesce(distance_m, 'inf') AS distance_m
        FROM (SELECT gers_id, osm_id, avg(is_same::INT) > 0.5 AS truth FROM match_labels
              GROUP BY ALL HAVING avg(is_same::INT) != 0.5)
        LEFT JOIN matches USING (gers_id, osm_id))
    SELECT radius_m,
           count(*) FILTER (distance_m <= radius_m AND truth) AS true_pos,
           count(*) FILTER (distance_m <= radius_m AND NOT truth) AS false_pos,
           count(*) FILTER (distance_m > radius_m AND truth) AS false_neg,
           count(*) FILTER (distance_m > radius_m AND NOT truth) AS true_neg,
           true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
           true_pos / nullif(true_pos + false_neg, 0) AS match_recall
    FROM {_RADII} LEFT JOIN judged ON true GROUP BY radius_m"""

TAG_MERGE = f"WITH {sql.PLACE_ROWS}, {sql.gold()} SELECT * FROM tag_lists"

TAG_CONFLICTS = f"""
    WITH {sql.PLACE_ROWS}, {sql.gold()}
    SELECT tag_key, count(*) AS place_count, count(*) FILTER (found > 1) AS conflict_count,
           conflict_count / place_count AS conflict_rate, max(found) AS max_values
    FROM (SELECT tag_key, len(list_filter(tag_values, lambda v: v != '')) AS found FROM tag_lists)
    WHERE found > 0 GROUP BY tag_key"""

TAG_KEY_USAGE = """
    WITH tags AS (
        SELECT unnest(map_entries(
            CASE WHEN NOT coalesce(json_valid(raw_tags), false) THEN osm_tags
                 WHEN json_type(raw_tags) != 'OBJECT' THEN osm_tags
                 ELSE raw_tags::JSON::MAP(VARCHAR, VARCHAR) END)) AS tag
        FROM pois)
    SELECT tag_key, count(*) AS row_count, count(filled) AS filled_count,
           count(DISTINCT filled) AS distinct_values,
           any_value(filled ORDER BY alike DESC, filled) AS top_value,
           count(filled) / (SELECT count(*) FROM pois) AS fill_rate
    FROM (SELECT tag.key AS tag_key, nullif(tag.value, '') AS filled,
                 count(*) OVER (PARTITION BY tag) AS alike FROM tags)
    GROUP BY tag_key"""

CATEGORY_AMENITY_CROSSWALK = f"""
    WITH {sql.PLACE_ROWS},
    counts AS (
        SELECT a.category, b.amenity, count(DISTINCT (a.gers_id, b.osm_id)) AS pair_count
        FROM {sql.pairs_within_radius("place_rows", "pois", 50)}
        WHERE a.gers_id IS NOT NULL AND b.osm_id IS NOT NULL
          AND a.category != '' AND b.amenity != ''
        GROUP BY ALL)
    SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY category) AS category_share,
           category_share
               / (sum(pair_count) OVER (PARTITION BY amenity) / sum(pair_count) OVER ()) AS lift
    FROM counts"""

TOP_CUISINES_BY_CITY = f"""
    WITH counts AS (
        SELECT city, lower({sql.strip("item")}) AS cuisine, count(DISTINCT osm_id) AS poi_count
        FROM (SELECT {sql.strip("a.city")} AS city, b.osm_id,
                     unnest(string_split(b.cuisine, ';')) AS item
              FROM {sql.pairs_within_radius("places", "pois", 50)})
        WHERE city != '' AND cuisine != '' AND osm_id IS NOT NULL GROUP BY ALL)
    SELECT city,
           row_number() OVER (PARTITION BY city ORDER BY poi_count DESC, cuisine)::INT AS rank_no,
           cuisine, poi_count
    FROM counts QUALIFY rank_no <= 5"""
