"""Streaming jobs that ingest and monitor the OSM edit feed, which has at-least-once delivery."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from placeweave import schemas
from placeweave.conflation.matches import OSM_ELEMENT_KEY, MATCH_RADIUS_M
from placeweave.functions.geo import (
    TILE_COLUMNS,
    distance_or_null,
    has_position,
    is_in_world_bounds,
    tile_of_point,
)
from placeweave.functions.times import to_micros, period_start_micros
from placeweave.sources import files
from placeweave.sources.tables import AppendTable, KeyedTable
from placeweave.streaming.batches import StreamJob, for_each_batch, deduplicate_stream

LATE_AFTER = timedelta(hours=24)
BURST_GAP = timedelta(minutes=30)
VERSIONS_PER_SEGMENT = 2**16

_ELEMENT_KEYS = list(OSM_ELEMENT_KEY)


def land_changes(
    changes: DataFrame,
    output: str,
    *,
    late_after: timedelta = LATE_AFTER,
    every: str | None = None,
) -> StreamJob:
    """Deduplicate changes and append each to the ``on_time`` or ``late`` table, by arrival delay."""
    schema = f"{schemas.POI_CHANGES}, delay_seconds bigint, route string"
    on_time_table, late_table = (
        AppendTable(changes.sparkSession, files.join(output, route), schema)
        for route in ("on_time", "late")
    )
    delay_micros = unix_micros("received_at") - unix_micros("edited_at")
    routed = deduplicate_stream(changes, "change_id").withColumns(
        {
            "delay_seconds": floor(delay_micros.cast("decimal(19)") / 1_000_000).cast(
                "bigint"
            ),
            "route": when(delay_micros > to_micros(late_after), "late").otherwise(
                "on_time"
            ),
        }
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        on_time_table.append(batch.filter("route = 'on_time'"), label)
        late_table.append(batch.filter("route = 'late'"), label)

    query = for_each_batch(routed, output, process_batch, every=every)
    return StreamJob(query, lambda: on_time_table.read().union(late_table.read()))


def track_edit_rates(
    changes: DataFrame,
    output: str,
    *,
    window: str = "24 hours",
    slide: str = "6 hours",
    every: str | None = None,
) -> StreamJob:
    """Maintain per-tile change counts over sliding windows of edit time."""
    rates = KeyedTable(
        changes.sparkSession,
        files.join(output, "rates"),
        "tile_lat int, tile_lon int, window_start timestamp, "
        "change_count bigint, create_count bigint, last_edit timestamp",
        [*TILE_COLUMNS, "window_start"],
    )
    counts = (
        _deduplicate_changes_with_tile(changes)
        .groupBy(*TILE_COLUMNS, F.window("edited_at", window, slide))
        .agg(
            count("*").alias("change_count"),
            count_if(col("change_kind") == "create").alias("create_count"),
            F.max("edited_at").alias("last_edit"),
        )
        .withColumn("window_start", col("window.start"))
    )
    query = for_each_batch(
        counts, output, rates.upsert, every=every, output_mode="update"
    )
    return StreamJob(query, rates.read)


def track_bursts(
    changes: DataFrame,
    output: str,
    *,
    gap: timedelta = BURST_GAP,
    every: str | None = None,
) -> StreamJob:
    """Sessionise each tile's edits into bursts, separated by inactivity longer than ``gap``.

    Edits in the same tumbling window of length ``gap`` always share a burst, so they are
    pre-aggregated. Even a hot tile then sends at most one row per window to its task.
    """
    bursts = KeyedTable(
        changes.sparkSession,
        files.join(output, "bursts"),
        "tile_lat int, tile_lon int, first_edit timestamp, last_edit timestamp, "
        "change_count bigint",
        TILE_COLUMNS,
        bucket_by=TILE_COLUMNS,
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        intervals = batch.groupBy(
            *TILE_COLUMNS, period_start_micros("edited_at", gap)
        ).agg(
            F.min("edited_at").alias("first_edit"),
            F.max("edited_at").alias("last_edit"),
            count("*").alias("change_count"),
        )
        existing = bursts.read(only=batch)
        bursts.upsert(
            _merge_spans(existing.union(intervals.select(*existing.columns)), gap),
            label,
        )

    edits = _deduplicate_changes_with_tile(changes).select(*TILE_COLUMNS, "edited_at")
    return StreamJob(
        for_each_batch(edits, output, process_batch, every=every), bursts.read
    )


def track_moves(
    changes: DataFrame,
    output: str,
    *,
    move_threshold_m: float = MATCH_RADIUS_M,
    every: str | None = None,
) -> StreamJob:
    """Maintain a summary of each element's versions, current state and moves.

    Versions may arrive out of order, so the version history is stored in a table. The summary of
    each element in a batch is recomputed from its bucket of that table.
    """
    spark = changes.sparkSession
    versions = KeyedTable(
        spark,
        files.join(output, "versions"),
        "osm_type string, osm_id bigint, osm_version int, change_id bigint, change_kind string, "
        "lat double, lon double",
        ["change_id"],
        bucket_by=_ELEMENT_KEYS,
    )
    elements = KeyedTable(
        spark,
        files.join(output, "elements"),
        "osm_type string, osm_id bigint, version_count bigint, last_version int, "
        "is_deleted boolean, far_moves bigint, max_move_m double",
        _ELEMENT_KEYS,
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        versions.upsert(batch.distinct(), label)
        elements.upsert(
            summarize_moves(versions.read(only=batch), move_threshold_m), label
        )

    query = for_each_batch(
        changes.select(*versions.columns), output, process_batch, every=every
    )
    return StreamJob(query, elements.read)


def summarize_moves(
    changes: DataFrame, move_threshold_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Summarise each element's versions and the moves between their positions.

    Versions are aggregated within segments and then across segment boundaries, so that no task
    has to sort the full history of a heavily edited element.
    """
    latest_change = F.max(struct("change_id", "change_kind", "lat", "lon")).alias(
        "winner"
    )
    is_delete = col("change_kind") == "delete"
    position = when(has_position() & ~is_delete, struct("osm_version", "lat", "lon"))
    version_state = struct(
        col("osm_version").alias("last_version"), is_delete.alias("is_deleted")
    )
    versions = (
        changes.groupBy(*_ELEMENT_KEYS, "osm_version")
        .agg(latest_change)
        .select("*", "winner.*")
        .select(
            *_ELEMENT_KEYS,
            floor(col("osm_version") / VERSIONS_PER_SEGMENT).alias("stretch"),
            lit(1).alias("version_count"),
            version_state.alias("latest"),
            lit(0).alias("far_moves"),
            lit(None).cast("double").alias("max_move_m"),
            position.alias("start"),
            position.alias("finish"),
        )
    )
    summary = _merge_segments(
        _merge_segments(versions, [*_ELEMENT_KEYS, "stretch"], move_threshold_m),
        _ELEMENT_KEYS,
        move_threshold_m,
    )
    return summary.select(
        *_ELEMENT_KEYS, "version_count", "latest.*", "far_moves", "max_move_m"
    )


def _merge_segments(
    segments: DataFrame, keys: list[str], move_threshold_m: float
) -> DataFrame:
    """Merge consecutive segments of a version history, including the moves between them."""
    previous_position = lag("finish").over(
        Window.partitionBy(*keys).orderBy("start.osm_version")
    )
    move_distance = distance_or_null(
        "previous.lat", "previous.lon", "start.lat", "start.lon"
    )
    return (
        segments.withColumn("previous", previous_position)
        .withColumn("move_m", move_distance)
        .groupBy(*keys)
        .agg(
            F.sum("version_count").alias("version_count"),
            F.max("latest").alias("latest"),
            (F.sum("far_moves") + count_if(col("move_m") > move_threshold_m)).alias(
                "far_moves"
            ),
            F.max(greatest("max_move_m", "move_m")).alias("max_move_m"),
            F.min("start").alias("start"),
            F.max("finish").alias("finish"),
        )
    )


def _deduplicate_changes_with_tile(changes: DataFrame) -> DataFrame:
    tiled = changes.filter(is_in_world_bounds()).withColumns(tile_of_point())
    return deduplicate_stream(
        tiled.select("change_id", *TILE_COLUMNS, "change_kind", "edited_at"),
        "change_id",
    )


def _merge_spans(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each tile's edit-time intervals that overlap or are at most ``gap`` apart."""
    tile_window = Window.partitionBy(*TILE_COLUMNS).orderBy("first_edit")
    previous_max_end = F.max("last_edit").over(
        tile_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = unix_micros("first_edit") - unix_micros(
        previous_max_end
    ) > to_micros(gap)
    return (
        intervals.withColumn("is_apart", is_new_burst)
        .withColumn("burst_no", count_if("is_apart").over(tile_window))
        .groupBy(*TILE_COLUMNS, "burst_no")
        .agg(
            F.min("first_edit").alias("first_edit"),
            F.max("last_edit").alias("last_edit"),
            F.sum("change_count").alias("change_count"),
        )
    )
