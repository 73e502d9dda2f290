"""Density-based clustering (DBSCAN) of POIs, to find areas such as shopping streets and malls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from placeweave.conflation.matches import MATCH_RADIUS_M
from placeweave.functions.geo import POINT_COLUMNS, is_in_world_bounds
from placeweave.operators.components import connected_components, with_component
from placeweave.operators.neighbours import (
    least_nearby,
    build_proximity_edges,
    sum_nearby,
)
from placeweave.operators.skew import lookup_join
from placeweave.sources.scratch import checkpoint


def density_clusters(
    pois: DataFrame, radius_m: float = MATCH_RADIUS_M, min_neighbours: int = 4
) -> DataFrame:
    """Classify each POI as ``core``, ``border`` or ``noise``, using its first position.

    A core point has at least ``min_neighbours`` others within the radius. Connected core points
    form a cluster, identified by their minimum ``osm_id``. A border point takes the lowest cluster
    id within the radius. Co-located POIs are aggregated into one weighted point, and no stage
    enumerates all pairs in a dense area.
    """
    first_position = F.min(struct("row_no", *POINT_COLUMNS)).alias("first")
    valid_pois = pois.filter(is_in_world_bounds() & isnotnull("osm_id"))
    points = checkpoint(
        valid_pois.groupBy("osm_id")
        .agg(first_position)
        .select("osm_id", "first.lat", "first.lon")
    )
    locations = points.groupBy(*POINT_COLUMNS).agg(
        F.min("osm_id").alias("spot"), count("*").alias("weight")
    )
    locations = checkpoint(locations)
    neighbour_counts = checkpoint(
        sum_nearby(
            locations.drop("weight"), locations.drop("spot"), radius_m, "weight"
        ).selectExpr(
            "spot",
            *POINT_COLUMNS,
            "weight - 1 AS neighbour_count",
            f"weight > {min_neighbours} AS is_core",
        )
    )
    cores = neighbour_counts.filter("is_core")
    non_cores = neighbour_counts.filter("NOT is_core")
    cores = checkpoint(_with_cluster_id(cores, radius_m))
    border_points = least_nearby(
        non_cores.select("spot", *POINT_COLUMNS),
        cores.select("cluster_id", *POINT_COLUMNS),
        radius_m,
        "cluster_id",
    )
    clustered = cores.unionByName(
        non_cores.join(border_points.drop(*POINT_COLUMNS), "spot", "left")
    )
    non_core_role = when(isnull("cluster_id"), "noise").otherwise("border")
    role = when(col("is_core"), "core").otherwise(non_core_role)
    return lookup_join(points, clustered, POINT_COLUMNS).select(
        "osm_id", role.alias("point_role"), "cluster_id", "neighbour_count"
    )


def _with_cluster_id(cores: DataFrame, radius_m: float) -> DataFrame:
    locations = cores.select("spot", *POINT_COLUMNS)
    components = connected_components(
        build_proximity_edges(locations, locations, radius_m, "spot")
    )
    min_node_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    cluster_ids = lookup_join(components, min_node_ids, ["component"]).drop("component")
    return with_component(cores, cluster_ids, "spot").withColumnRenamed(
        "component", "cluster_id"
    )
