"""Resumable continental job: write silver partitioned by tile, then merge it and publish gold.

Tiles are the unit of storage and recovery, not of parallelism. Each batch of tiles (a "wave") is
conflated in one Spark job, so the rows of a dense tile are still distributed across the cluster.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, size

from placeweave import schemas
from placeweave.conflation.matches import MATCH_RADIUS_M
from placeweave.conflation.silver import build_silver
from placeweave.functions.box import NORTH_AMERICA, BoundingBox
from placeweave.functions.geo import TILE_COLUMNS, is_in_world_bounds, tile_of_point
from placeweave.operators.ranking import smallest_n_per_group
from placeweave.plans.poi_updates import IncrementalPoiStore, find_stale_tiles
from placeweave.plans.publish import publish_gold
from placeweave.sources import files, layers, releases
from placeweave.sources.scratch import checkpoint, checkpoint_and_count, temporary_pins

log = logging.getLogger(__name__)

Tile = tuple[int, int]

# Each batch scans the POIs in its latitude band, so small jobs use two batches and large jobs more.
WAVES = 16
MIN_WAVE_PLACES = 1_000_000
MAX_WAVE_PLACES = 100_000_000

_TILE_SILVER = f"{schemas.SILVER}, run_no int, tile_lat int, tile_lon int"


@dataclass(frozen=True)
class ContinentJob:
    """Job configuration. ``poi_source`` is the path of a POI extract or :class:`IncrementalPoiStore`.

    An interruption loses at most one batch. The batch size is derived from the tile plan unless
    ``places_per_wave`` is set.
    """

    output: str
    release: str
    release_source: str
    poi_source: str
    box: BoundingBox = NORTH_AMERICA
    radius_m: float = MATCH_RADIUS_M
    places_per_tile: int | None = None
    places_per_wave: int | None = None
    theme: str = "places"
    feature_type: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "release", releases.release_id(self.release))
        releases.check_themes([self.theme])
        if not self.release_source:
            raise ValueError("a tiled run needs a release source")
        if not self.poi_source:
            raise ValueError("a tiled run needs a POI source")

    @property
    def tiles_folder(self) -> str:
        """Output directory for this release's tiles."""
        return files.join(self.output, "silver", self.release, "tiles")

    @property
    def recipe(self) -> str:
        """Fingerprint of the options that determine tile contents, excluding the POI source."""
        places_config = (
            f"{self.release_source} in {self.box}, limit {self.places_per_tile}"
        )
        feature_type = self.feature_type or releases.THEME_TYPES[self.theme]
        return (
            f"{self.theme}/{feature_type} of {places_config}, radius {self.radius_m:g}"
        )


@dataclass(frozen=True)
class TileInputs:
    """A job's input DataFrames and its tile ``plan``, as returned by :func:`plan_tiles`."""

    pois: DataFrame
    features: DataFrame
    plan: dict[Tile, int]


def plan_tiles(spark: SparkSession, job: ContinentJob) -> dict[Tile, int]:
    """Return place counts for non-empty tiles, sorted by tile. The globe has about 65,000 tiles."""
    return _loads(_places(_features(spark, job), job, job.box))


def conflate_tiles(
    spark: SparkSession,
    job: ContinentJob,
    *,
    first_tiles: int | None = None,
    redo: Collection[Tile] = (),
    inputs: TileInputs | None = None,
) -> list[Tile]:
    """Write silver for all unfinished tiles and those in ``redo``; return the tiles processed.

    ``first_tiles`` limits the run to the first N tiles of the plan. Other tiles are left untouched,
    and nothing is written once all tiles are finished. Changing the POI source invalidates every
    tile, unless ``redo`` lists the affected ones. Runs over the same release can share ``inputs``
    so that the release is validated and counted only once.
    """
    inputs = inputs or _load_tile_inputs(spark, job)
    plan = inputs.plan
    progress = _TileCheckpoint(spark, job, any_pois=bool(redo))
    pending = [
        tile
        for tile in list(plan)[:first_tiles]
        if tile not in progress.finished or tile in redo
    ]
    if pending or progress.unfinished or plan.keys() - progress.finished:
        progress.begin_run(plan, pending)
    batch_size = job.places_per_wave or _compute_batch_size(sum(plan.values()))
    for batch in _batch_tiles({tile: plan[tile] for tile in pending}, batch_size):
        with temporary_pins(spark):
            silver = _conflate_batch(inputs.features, inputs.pois, job, batch)
            # Rebalance so that dense tiles are split across tasks and sparse tiles get a single file.
            output_df = silver.withColumn("run_no", lit(progress.run_no)).hint(
                "rebalance", *TILE_COLUMNS
            )
            layers.write_tiles(output_df, job.tiles_folder, keep_other_tiles=True)
        progress.finish(batch)
        log.info("finished %d of %d tiles", len(progress.finished), len(plan))
    return pending


def read_tiles(spark: SparkSession, job: ContinentJob) -> DataFrame:
    """Read the release's stored tiles, including each row's tile columns and run number."""
    if not files.exists(spark, job.tiles_folder):
        return spark.createDataFrame([], _TILE_SILVER).limit(0)
    return spark.read.schema(_TILE_SILVER).parquet(
        job.tiles_folder, pathGlobFilter="*.parquet"
    )


def summarize_tiles(tiles: DataFrame) -> DataFrame:
    """Count places and matches per stored tile, along with the run that wrote it."""
    match_count = size("osm_ids")
    return tiles.groupBy(*TILE_COLUMNS, "run_no").agg(
        F.count("*").alias("place_count"),
        count_if(match_count > 0).alias("matched_places"),
        F.sum(match_count).alias("match_count"),
    )


def merge_tiles(spark: SparkSession, job: ContinentJob) -> DataFrame:
    """Merge the tiles into the release's silver layer, then publish and return gold.

    Only complete releases are published: unfinished or row-limited tiles raise an error.
    """
    if job.places_per_tile is not None:
        raise ValueError(
            "tiles with a limit on their places are not merged into a release"
        )
    progress = _TileCheckpoint(spark, job)
    if progress.unfinished:
        raise RuntimeError(
            f"{len(progress.unfinished)} tiles of {job.release} are not finished"
        )
    tiles = read_tiles(spark, job).filter(_in_tiles(progress.finished))
    silver_path = layers.silver_path(job.output, release=job.release)
    layers.write_silver(tiles.drop("run_no", *TILE_COLUMNS), silver_path)
    gold = publish_gold(
        spark, silver_path, layers.gold_path(job.output, release=job.release)
    )
    progress.mark_published()
    return gold


def run_continent(
    spark: SparkSession,
    job: ContinentJob,
    *,
    first_tiles: int | None = None,
    redo: Collection[Tile] = (),
) -> DataFrame | None:
    """Conflate the remaining tiles, merge all tiles, and return the published gold layer.

    A trial run with a tile or place limit writes its tiles, but leaves the release's silver and
    gold unchanged and returns ``None``.
    """
    conflate_tiles(spark, job, first_tiles=first_tiles, redo=redo)
    if first_tiles is not None or job.places_per_tile is not None:
        log.info("a limited run is not merged; its tiles are in %s", job.tiles_folder)
        return None
    return merge_tiles(spark, job)


def refresh_continent(
    spark: SparkSession, job: ContinentJob, changes: DataFrame
) -> DataFrame:
    """Apply POI changes, rebuild the stale tiles, and return the published gold layer.

    The first call loads the job's POI extract into a store under its output directory and builds
    all tiles from it. Tiles are invalidated before the changes are written, so an interrupted call
    can be retried safely. Changes that were already applied are ignored.
    """
    incremental_job = replace(
        job, poi_source=files.join(job.output, "pois", job.release)
    )
    poi_store = IncrementalPoiStore(spark, incremental_job.poi_source)
    if not poi_store.is_loaded():
        poi_store.load(_pois(spark, job))
    inputs = _load_tile_inputs(spark, incremental_job)
    conflate_tiles(spark, incremental_job, inputs=inputs)

    new_changes, change_count = checkpoint_and_count(poi_store.news(changes))
    if change_count:
        places = _places(inputs.features, job, job.box)
        stale_tiles = find_stale_tiles(
            places,
            poi_store.read(only=new_changes),
            new_changes,
            job.radius_m,
            reduced=True,
        )
        _TileCheckpoint(spark, incremental_job).strike_off(
            set(map(tuple, stale_tiles.select(*TILE_COLUMNS).collect()))
        )
        poi_store.store(new_changes)
        conflate_tiles(
            spark, incremental_job, inputs=replace(inputs, pois=poi_store.read())
        )
    if _TileCheckpoint(spark, incremental_job).is_published:
        return layers.read_gold(
            spark, layers.gold_path(job.output, release=job.release)
        )
    return merge_tiles(spark, incremental_job)


def _load_tile_inputs(spark: SparkSession, job: ContinentJob) -> TileInputs:
    pois = _pois(spark, job)
    features = _features(spark, job)
    return TileInputs(pois, features, _loads(_places(features, job, job.box)))


def _pois(spark: SparkSession, job: ContinentJob) -> DataFrame:
    poi_store = IncrementalPoiStore(spark, job.poi_source)
    if poi_store.is_loaded():
        return poi_store.read()
    return layers.read_parquet(spark, job.poi_source, "POI source")


def _features(spark: SparkSession, job: ContinentJob) -> DataFrame:
    return releases.read_theme(
        spark, job.release_source, job.release, job.theme, job.feature_type
    )


def _places(features: DataFrame, job: ContinentJob, box: BoundingBox) -> DataFrame:
    places = releases.sample_places(features, box, job.theme)
    return places.filter(is_in_world_bounds()).withColumns(tile_of_point())


def _loads(places: DataFrame) -> dict[Tile, int]:
    place_counts = places.groupBy(*TILE_COLUMNS).count().collect()
    return {(lat, lon): count for lat, lon, count in sorted(place_counts)}


def _compute_batch_size(places: int) -> int:
    return min(
        max(places // WAVES, MIN_WAVE_PLACES), math.ceil(places / 2), MAX_WAVE_PLACES
    )


def _batch_tiles(
    place_counts: dict[Tile, int], places_per_wave: int
) -> Iterator[list[Tile]]:
    batch: list[Tile] = []
    places_in_batch = 0
    for tile, place_count in place_counts.items():
        batch.append(tile)
        places_in_batch += place_count
        if places_in_batch >= places_per_wave:
            yield batch
            batch, places_in_batch = [], 0
    if batch:
        yield batch


def _conflate_batch(
    features: DataFrame, pois: DataFrame, job: ContinentJob, batch: list[Tile]
) -> DataFrame:
    """Conflate a batch of tiles, pushing its latitude range down to both input scans."""
    south = max(batch[0][0], job.box.south)
    north = min(batch[-1][0] + 1, job.box.north)
    latitude_band = BoundingBox(south, job.box.west, north, job.box.east)
    places = _places(features, job, latitude_band).filter(_in_tiles(batch))
    if job.places_per_tile is not None:
        places = smallest_n_per_group(
            places, TILE_COLUMNS, ["gers_id"], job.places_per_tile
        )
    silver = build_silver(checkpoint(places), pois, job.radius_m, pin_nearby=True)
    return silver.withColumns(tile_of_point())


def _in_tiles(tiles: Collection[Tile]) -> Column:
    tile_ids = ", ".join(str(lat * 1000 + lon) for lat, lon in tiles)
    return expr(f"tile_lat * 1000 + tile_lon IN ({tile_ids})") if tiles else lit(False)


class _TileCheckpoint:
    """Track a release's finished tiles in numbered checkpoint files, using the latest complete one.

    A tile is invalidated before it is written and marked finished only after its files are
    committed. Tiles built from different sources or options, as in a trial run, count as unfinished.
    """

    def __init__(
        self, spark: SparkSession, job: ContinentJob, *, any_pois: bool = False
    ) -> None:
        self._spark, self._job = spark, job
        self._folder = files.join(job.output, "silver", job.release, "ledger")
        paths = files.matching(spark, files.join(self._folder, "*.json"))
        self._notes = len(paths)
        states = (files.read_metadata(spark, path) for path in reversed(paths))
        state = next(filter(None, states), {})
        self.run_no: int = state.get("run_no", 0)
        poi_source_matches = any_pois or state.get("pois") == str(job.poi_source)
        is_valid = poi_source_matches and state.get("recipe") == job.recipe
        self.finished: set[Tile] = set(
            map(tuple, state["finished"] if is_valid else [])
        )
        self.unfinished: set[Tile] = (
            set(map(tuple, state.get("planned", []))) - self.finished
        )
        self.is_published: bool = is_valid and state.get("published", False)

    def begin_run(self, plan: Collection[Tile], pending: Collection[Tile]) -> None:
        self.run_no += 1
        self.unfinished = set(plan) - self.finished
        self.strike_off(pending)

    def strike_off(self, tiles: Collection[Tile]) -> None:
        self.finished -= set(tiles)
        self.unfinished |= set(tiles)
        self.is_published &= not self.unfinished
        self._store()

    def mark_published(self) -> None:
        self.is_published = True
        self._store()

    def finish(self, tiles: Collection[Tile]) -> None:
        self.finished |= set(tiles)
        self.unfinished -= set(tiles)
        self._store()

    def _store(self) -> None:
        self._notes += 1
        state = {
            "run_no": self.run_no,
            "recipe": self._job.recipe,
            "pois": str(self._job.poi_source),
            "planned": sorted(self.finished | self.unfinished),
            "finished": sorted(self.finished),
            "published": self.is_published,
        }
        files.write_note(
            self._spark, files.join(self._folder, f"{self._notes:08d}.json"), state
        )
