"""Streaming jobs that process saved map responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from placeweave.conflation.matches import OSM_ELEMENT_KEY
from placeweave.functions.times import to_micros, period_start_micros
from placeweave.operators.box_join import box_join
from placeweave.sources import files
from placeweave.sources.responses import (
    CACHE_TTL,
    explode_located_elements,
    parse_responses,
    raw_pois,
    unreadable_responses,
)
from placeweave.sources.tables import AppendTable, KeyedTable
from placeweave.streaming.batches import StreamJob, for_each_batch, deduplicate_stream

_OBSERVATION_COLUMNS = [
    "last_seen",
    "response_id",
    "element_no",
    "lat",
    "lon",
    "name",
    "amenity",
]


def track_sightings(
    responses: DataFrame, output: str, *, every: str | None = None
) -> StreamJob:
    """Upsert each element's latest sighting into ``pois``; append bad bodies to ``unreadable``."""
    spark = responses.sparkSession
    unreadable_table = AppendTable(
        spark, files.join(output, "unreadable"), "response_id bigint, body string"
    )
    pois_table = KeyedTable(
        spark,
        files.join(output, "pois"),
        "osm_type string, osm_id bigint, lat double, lon double, name string, amenity string, "
        "sightings bigint, first_seen timestamp, last_seen timestamp, "
        "response_id bigint, element_no int",
        OSM_ELEMENT_KEY,
        bucket_by=OSM_ELEMENT_KEY,
    )

    def process_batch(parsed: DataFrame, batch_label: str) -> None:
        unreadable_table.append(unreadable_responses(parsed), batch_label)
        fetched_at = col("fetched_at")
        observations = raw_pois(
            explode_located_elements(parsed, "fetched_at")
        ).withColumns(
            {"sightings": lit(1), "first_seen": fetched_at, "last_seen": fetched_at}
        )
        merged = (
            pois_table.read(only=observations)
            .union(observations.select(*pois_table.columns))
            .groupBy(*OSM_ELEMENT_KEY)
            .agg(
                F.sum("sightings").alias("sightings"),
                F.min("first_seen").alias("first_seen"),
                F.max(struct(*_OBSERVATION_COLUMNS)).alias("latest"),
            )
        )
        pois_table.upsert(merged.select("*", "latest.*"), batch_label)

    query = for_each_batch(
        parse_responses(responses), output, process_batch, every=every
    )
    return StreamJob(query, lambda: pois_table.read().drop("response_id", "element_no"))


def find_stale_responses(
    responses: DataFrame,
    changes: DataFrame,
    output: str,
    *,
    reuse_period: timedelta = CACHE_TTL,
    every: str | None = None,
) -> StreamJob:
    """Join responses to edits within their bounding box and reuse period; append each pair once.

    Either stream may arrive late, so both are persisted to tables. Each micro-batch reads only the
    time range it can match and uses a grid-based spatial join, because a stream-stream join on a
    bounding box could not balance the load.
    """
    spark = responses.sparkSession
    boxes_table = AppendTable(
        spark,
        files.join(output, "boxes"),
        "response_id bigint, fetched_at timestamp, "
        "south double, west double, north double, east double",
    )
    edits_table = AppendTable(
        spark,
        files.join(output, "edits"),
        "change_id bigint, osm_id bigint, edited_at timestamp, lat double, lon double",
    )
    stale_table = AppendTable(
        spark,
        files.join(output, "stale"),
        "response_id bigint, change_id bigint, osm_id bigint, "
        "fetched_at timestamp, edited_at timestamp",
    )
    ttl_micros = to_micros(reuse_period)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        new_boxes = batch.filter("response_id IS NOT NULL").select(*boxes_table.columns)
        new_edits = batch.filter("change_id IS NOT NULL").select(*edits_table.columns)
        event_time = unix_micros(coalesce("fetched_at", "edited_at"))
        earliest, latest = batch.select(
            F.min(event_time) - ttl_micros, F.max(event_time) + ttl_micros
        ).first()
        time_range = [
            timestamp_micros(lit(bound).cast("bigint")) for bound in (earliest, latest)
        ]
        old_boxes = boxes_table.read(before=batch_label).filter(
            col("fetched_at").between(*time_range)
        )
        old_edits = edits_table.read(before=batch_label).filter(
            col("edited_at").between(*time_range)
        )
        stale_table.append(
            _join_incremental(old_boxes, new_boxes, old_edits, new_edits, reuse_period),
            batch_label,
        )
        boxes_table.append(new_boxes, batch_label)
        edits_table.append(new_edits, batch_label)

    events = responses.select(*boxes_table.columns).unionByName(
        deduplicate_stream(changes.select(*edits_table.columns), "change_id"),
        allowMissingColumns=True,
    )
    return StreamJob(
        for_each_batch(events, output, process_batch, every=every), stale_table.read
    )


def _join_incremental(
    old_boxes: DataFrame,
    new_boxes: DataFrame,
    old_edits: DataFrame,
    new_edits: DataFrame,
    reuse_period: timedelta,
) -> DataFrame:
    """Join new boxes to all edits, and old boxes to new edits only."""

    def union_with_flag(
        for_new_boxes: DataFrame, for_old_boxes: DataFrame
    ) -> DataFrame:
        flagged = for_new_boxes.withColumn("is_new_box", lit(True))
        return flagged.union(for_old_boxes.withColumn("is_new_box", lit(False)))

    ttl_micros = to_micros(reuse_period)
    period_start = period_start_micros("fetched_at", reuse_period)
    boxes = union_with_flag(new_boxes, old_boxes)
    edits = union_with_flag(old_edits.union(new_edits), new_edits)
    pairs = box_join(
        edits.withColumn("period", period_start_micros("edited_at", reuse_period)),
        boxes.withColumn(
            "period", explode(array(period_start, period_start + ttl_micros))
        ),
        on=["is_new_box", "period"],
    )
    age_micros = unix_micros("edited_at") - unix_micros("fetched_at")
    return pairs.filter((age_micros > 0) & (age_micros < ttl_micros))
