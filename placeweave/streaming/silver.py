"""Streaming jobs that update matches as places arrive or POIs are edited."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from placeweave import schemas
from placeweave.conflation.matches import MATCH_RADIUS_M
from placeweave.conflation.silver import POI_COLUMNS, enrich_places
from placeweave.conflation.standardize import standardize_places, standardize_pois
from placeweave.plans.poi_updates import IncrementalMatchStore
from placeweave.sources import files
from placeweave.sources.point_table import PointTable
from placeweave.sources.scratch import checkpoint, scratch_folder
from placeweave.sources.tables import AppendTable
from placeweave.streaming.batches import StreamJob, for_each_batch


def enrich_arrivals(
    places: DataFrame,
    pois: DataFrame,
    output: str,
    radius_m: float = MATCH_RADIUS_M,
    *,
    every: str | None = None,
) -> StreamJob:
    """Match each incoming place against static POIs and append it to the silver table.

    A stream cannot wait for all rows with the same ID, so each row is matched on its own
    coordinates. POIs are spatially partitioned at startup, so a micro-batch reads only nearby ones.
    """
    spark = places.sparkSession
    silver_table = AppendTable(spark, files.join(output, "silver"), schemas.SILVER)
    pois = standardize_pois(pois).select(*POI_COLUMNS)
    schema = pois.schema.toNullable().toDDL()
    pois_table = PointTable(
        spark, scratch_folder(spark, "poi-map"), schema, ["row_no"], radius_m
    )
    pois_table.replace(pois)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        silver_table.append(
            enrich_places(
                batch, checkpoint(pois_table.around(batch)), radius_m, key="point"
            ),
            batch_label,
        )

    place_stream = standardize_places(places).withColumn(
        "point", concat_ws(",", "lat", "lon")
    )
    return StreamJob(
        for_each_batch(place_stream, output, process_batch, every=every),
        silver_table.read,
    )


def keep_matches_current(
    places: DataFrame,
    pois: DataFrame,
    changes: DataFrame,
    output: str,
    radius_m: float = MATCH_RADIUS_M,
    *,
    every: str | None = None,
) -> StreamJob:
    """Store initial matches for all places, then rematch only those affected by each batch."""
    match_store = IncrementalMatchStore(changes.sparkSession, output, radius_m)
    match_store.load(places, pois)
    query = for_each_batch(
        changes,
        output,
        lambda batch, _: match_store.apply(batch, report=False),
        every=every,
    )
    return StreamJob(query, match_store.read)
