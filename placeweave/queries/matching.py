"""Queries for place-to-POI and place-to-place matching and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeweave.conflation import bridge, names, positions, resolution
from placeweave.conflation.matches import find_radius_matches
from placeweave.conflation.standardize import standardize_places, standardize_pois
from placeweave.functions.geo import is_in_world_bounds
from placeweave.operators.nearest import nearest
from placeweave.queries.data import (
    RELEASE,
    read_current_places,
    read_places_and_pois,
    table,
)
from placeweave.sources.releases import filter_by_release


def radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all place-POI pairs within 50 m, with their distance."""
    places, pois = read_places_and_pois(spark, data_dir)
    return find_radius_matches(standardize_places(places), standardize_pois(pois))


def name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match places to POIs within 500 m by name similarity."""
    return names.match_by_name(*read_places_and_pois(spark, data_dir))


def name_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the names in each radius match by edit distance and trigram cosine similarity."""
    return names.score_names(*read_places_and_pois(spark, data_dir))


def address_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match places to POIs within 500 m with the same house number and a similar street name."""
    return names.match_by_address(*read_places_and_pois(spark, data_dir))


def nearest_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest POIs to each current place, with no distance limit."""
    places = (
        read_current_places(spark, data_dir)
        .filter(is_in_world_bounds())
        .select("id", "lat", "lon")
    )
    neighbors = nearest(
        places, table(spark, data_dir, "pois").filter(is_in_world_bounds()), "osm_id", 3
    )
    return neighbors.select("id", "rank_no", "osm_id", "distance_m")


def golden_venue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build golden records by merging each current place with the nearest POI of the same name."""
    return names.golden_records(
        read_current_places(spark, data_dir), table(spark, data_dir, "pois")
    )


def bridge_first_conflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link current places to POIs using the bridge file, falling back to radius matching."""
    links = table(spark, data_dir, "bridge_links")
    pois = table(spark, data_dir, "pois")
    return bridge.link_bridge_first(read_current_places(spark, data_dir), links, pois)


def bridge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each bridge link for dangling references or an excessive place-to-POI distance."""
    features = filter_by_release(table(spark, data_dir, "release_features"), RELEASE)
    links = table(spark, data_dir, "bridge_links")
    pois = table(spark, data_dir, "pois")
    return bridge.audit_links(links, features, pois)


def bridge_link_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a current place as the replacement for each bridge link to a retired place."""
    links = table(spark, data_dir, "bridge_links")
    return bridge.repair_links(
        links, table(spark, data_dir, "release_features"), RELEASE
    )


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections for place rows with swapped coordinates or unwrapped longitudes."""
    return positions.propose_repairs(*read_places_and_pois(spark, data_dir))


def source_offset_by_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median offset per tile between current places and POIs of the same name."""
    pois = table(spark, data_dir, "pois")
    return positions.offsets_by_tile(read_current_places(spark, data_dir), pois)


def match_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each place to its connected component in the place-POI match graph."""
    return resolution.group_matches(*read_places_and_pois(spark, data_dir))


def duplicate_place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate places and assign each place its cluster's canonical id."""
    return resolution.cluster_duplicates(table(spark, data_dir, "places"))


def one_to_one_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily reduce the radius matches to one-to-one place-POI pairs, closest first."""
    return resolution.match_one_to_one(*read_places_and_pois(spark, data_dir))
