"""DuckDB reference SQL for the release and POI update queries."""

from placeweave.queries import sql_parts as sql

_CORNERS = "[bbox.xmin, bbox.xmax, bbox.ymin, bbox.ymax]"
_RELEASES = """releases AS (
        SELECT release_id, row_number() OVER (ORDER BY release_id) AS release_no,
               lead(release_id) OVER (ORDER BY release_id) AS next_id
        FROM (SELECT DISTINCT release_id FROM release_features))"""
_CHANGED_FIELDS = ", ".join(
    f"if(a.id = b.id AND a.{field} IS DISTINCT FROM b.{field}, '{field}', NULL)"
    for field in ("theme", "feature_type", "bbox", "name", "category", "city")
)

RELEASE_DIFF = f"""
    WITH {sql.FEATURES}, compared AS (SELECT * REPLACE ({_CORNERS} AS bbox) FROM features)
    SELECT coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           list_filter([{_CHANGED_FIELDS}], lambda field: field IS NOT NULL) AS changed_fields,
           {sql.distance("a", "b")} AS moved_m
    FROM (FROM compared WHERE {sql.PREVIOUS}) a
    FULL JOIN (FROM compared WHERE {sql.CURRENT}) b ON a.id = b.id
    WHERE change_kind != 'changed' OR len(changed_fields) > 0"""

RELEASE_ID_CHURN = f"""
    WITH {sql.FEATURES}, {_RELEASES},
    listed AS (FROM features JOIN releases USING (release_id) WHERE {sql.IS_PLACE}),
    retired AS (
        FROM listed a ANTI JOIN listed b ON a.id = b.id AND a.release_no + 1 = b.release_no),
    fresh AS (FROM listed a ANTI JOIN listed b ON a.id = b.id AND a.release_no - 1 = b.release_no)
    SELECT b.release_id, a.id AS old_id, b.id AS new_id, distance_m
    FROM {sql.pairs_within_radius("retired", "fresh", 50)}
    WHERE a.next_id = b.release_id AND {sql.normalize_name("a.name")} = nullif({sql.normalize_name("b.name")}, '')"""

RELEASE_HISTORY = f"""
    WITH {sql.FEATURES}, {_RELEASES}
    SELECT id, min(release_id) AS valid_from, last(next_id ORDER BY release_no) AS valid_to,
           name, category, city, lat, lon
    FROM (SELECT *, {_CORNERS} AS corners,
                 release_no - row_number() OVER (
                     PARTITION BY id, name, category, city, {_CORNERS} ORDER BY release_no) AS run
          FROM features JOIN releases USING (release_id))
    GROUP BY id, name, category, city, lat, lon, corners, run"""

GOLD_RELEASE_UPSERT = f"""
    WITH {sql.FEATURES},
    listed AS (
        SELECT * REPLACE (id || release_id AS gers_id) FROM features
        WHERE {sql.IS_PLACE} AND ({sql.PREVIOUS} OR {sql.CURRENT})),
    {sql.gold("listed")}
    SELECT coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
                WHEN a.gold_text = b.gold_text THEN 'same' ELSE 'rewritten' END AS outcome,
           b.gold_text
    FROM (FROM gold WHERE {sql.PREVIOUS}) a
    FULL JOIN (FROM gold WHERE {sql.CURRENT}) b ON a.id = b.id"""

POI_CHANGES_MERGE = f"WITH {sql.EDITED_POIS} SELECT * FROM edited_pois"

SILVER_INCREMENTAL_REFRESH = f"""
    WITH {sql.PLACE_ROWS}, {sql.EDITED_POIS},
    states AS (
        SELECT osm_id, lat, lon, false AS is_after FROM pois
        UNION ALL SELECT osm_id, lat, lon, true FROM edited_pois),
    found AS (
        SELECT a.gers_id, b.osm_id, bool_or(NOT b.is_after) AS had, bool_or(b.is_after) AS has
        FROM {sql.pairs_within_radius("place_rows", "states", 50)}
        WHERE a.gers_id IS NOT NULL AND b.osm_id IS NOT NULL GROUP BY ALL)
    SELECT gers_id, coalesce(list(osm_id ORDER BY osm_id) FILTER (has), []) AS osm_ids,
           coalesce(list(osm_id ORDER BY osm_id) FILTER (NOT had), []) AS gained_ids,
           coalesce(list(osm_id ORDER BY osm_id) FILTER (NOT has), []) AS lost_ids
    FROM found GROUP BY gers_id HAVING bool_or(had != has)"""

TILE_REBUILD_PLAN = f"""
    WITH {sql.FEATURES}, {sql.EDITED_POIS},
    touched AS (
        SELECT lat, lon FROM pois SEMI JOIN winners USING (osm_type, osm_id)
        UNION ALL SELECT lat, lon FROM winners WHERE change_kind != 'delete')
    SELECT {sql.TILE}, count(*) AS place_count,
           count(*) FILTER (id IN (SELECT a.id FROM {sql.pairs_within_radius("released", "touched", 50)}))
               AS affected_places
    FROM released WHERE {sql.ON_MAP} GROUP BY 1, 2 HAVING affected_places > 0"""
