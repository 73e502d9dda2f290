"""Graph-based entity resolution for ambiguous matches and duplicate places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from placeweave.conflation.matches import (
    MATCH_RADIUS_M,
    drop_null_keys,
    find_radius_matches,
)
from placeweave.conflation.sites import find_sites, with_sites
from placeweave.conflation.standardize import standardize_places, standardize_pois
from placeweave.functions.geo import POINT_COLUMNS, to_millimetres
from placeweave.functions.text import normalize_name
from placeweave.operators.components import connected_components
from placeweave.operators.greedy_matching import greedy_matching
from placeweave.operators.neighbours import build_proximity_edges
from placeweave.operators.skew import lookup_join
from placeweave.sources.scratch import checkpoint


def match_one_to_one(
    places: DataFrame, pois: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Greedily match places and POIs one-to-one, closest pairs first.

    The pairs are shuffled several times, so places and sites use numeric surrogate keys.
    """
    places = drop_null_keys(find_sites(places).places, "gers_id").select(
        "gers_id", "site", *POINT_COLUMNS
    )
    sorted_ids = places.select("gers_id").distinct().orderBy("gers_id")
    id_lookup = checkpoint(
        sorted_ids.withColumn("place_no", monotonically_increasing_id())
    )
    places = checkpoint(lookup_join(places, id_lookup, ["gers_id"]).drop("gers_id"))
    places = _assign_site_ids(places, "place_no")
    pois = drop_null_keys(standardize_pois(pois), "osm_id").select(
        "osm_id", "row_no", *POINT_COLUMNS
    )
    pois = _assign_site_ids(with_sites(pois, ["osm_id"]), "osm_id")
    members = (
        places.select("site", "place_no").distinct(),
        pois.select("site", "osm_id").distinct(),
    )
    pois = pois.withColumnRenamed("site", "poi_site")
    pairs = find_radius_matches(
        places, pois, radius_m, key="site", poi_key=["poi_site"]
    )
    pairs = pairs.selectExpr("site AS place_no", "poi_site AS osm_id", "distance_m")
    matches = greedy_matching(
        pairs, "place_no", "osm_id", to_millimetres("distance_m"), members=members
    )
    return matches.join(id_lookup, "place_no").select("gers_id", "osm_id", "distance_m")


def group_matches(
    places: DataFrame, pois: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Return each place's connected component in the match graph, with place and POI counts.

    ``component_id`` is the component's smallest ``gers_id``. Large components indicate locations,
    such as malls, where matching by distance alone is ambiguous.
    """
    places = drop_null_keys(standardize_places(places), "gers_id").select(
        "gers_id", *POINT_COLUMNS
    )
    places = checkpoint(places.distinct())
    # Normalised place ids never start with a space, so this prefix prevents node id collisions.
    poi_node = concat(lit(" "), "osm_id").alias("gers_id")
    pois = (
        drop_null_keys(standardize_pois(pois), "osm_id")
        .select(poi_node, *POINT_COLUMNS)
        .distinct()
    )
    components = connected_components(
        build_proximity_edges(places, pois, radius_m, "gers_id")
    )
    is_poi = col("node").startswith(" ")
    component_stats = components.groupBy("component").agg(
        F.min(when(~is_poi, col("node"))).alias("smallest"),
        count_if(~is_poi).alias("place_count"),
        count_if(is_poi).alias("poi_count"),
    )
    places_with_stats = _with_component_stats(
        places, components, component_stats, "component_id"
    )
    return places_with_stats.fillna({"place_count": 1, "poi_count": 0})


def cluster_duplicates(
    places: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Assign each place a ``canonical_id`` by transitively clustering nearby same-name places."""
    places = drop_null_keys(standardize_places(places), "gers_id")
    places = checkpoint(
        places.select(
            "gers_id", *POINT_COLUMNS, normalize_name("name").alias("name")
        ).distinct()
    )
    named_places = places.filter("name != ''")
    components = connected_components(
        build_proximity_edges(
            named_places, named_places, radius_m, "gers_id", on="name"
        )
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("cluster_size")
    )
    return _with_component_stats(
        places, components, component_stats, "canonical_id"
    ).fillna({"cluster_size": 1})


def _assign_site_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Replace each ``site`` with its minimum ``id_column``. Only shared sites need a lookup."""
    id_ranges = df.groupBy("site").agg(
        F.min(id_column).alias("least"), F.max(id_column).alias("most")
    )
    joined = lookup_join(
        df, checkpoint(id_ranges.filter("least < most").drop("most")), ["site"]
    )
    return checkpoint(
        joined.withColumn("site", coalesce("least", id_column)).drop("least")
    )


def _with_component_stats(
    places: DataFrame,
    components: DataFrame,
    component_stats: DataFrame,
    output_column: str,
) -> DataFrame:
    """Join each place to its component's minimum id and counts. Isolated places keep their id."""
    node_stats = lookup_join(
        components, component_stats, ["component"]
    ).withColumnRenamed("node", "gers_id")
    return (
        places.select("gers_id")
        .distinct()
        .join(node_stats.drop("component"), "gers_id", "left")
        .withColumn("smallest", coalesce("smallest", "gers_id"))
        .withColumnRenamed("smallest", output_column)
    )
