"""Store places sorted by geohash, so that bounding box queries can skip most files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from placeweave.functions.box import BoundingBox
from placeweave.functions.geo import geohash, has_position
from placeweave.functions.text import null_to_empty
from placeweave.session import choose_partition_count
from placeweave.sources import files
from placeweave.sources.layers import write_parquet

GEOHASH_LENGTH = 9


def write_ordered(
    places: DataFrame, output: str, file_count: int | None = None
) -> DataFrame:
    """Write places to ``rows``, sorted by an added ``geohash``, and per-file statistics to ``index``.

    Files are split at quantiles rather than at cell boundaries, so a dense city spans many files.
    Their ranges are disjoint, except that a geohash with more rows than the average file is salted
    across adjacent files. Rows with a null geohash sort first and are treated as one geohash.
    """
    file_count = file_count or choose_partition_count(places)
    geohashed = places.withColumn("geohash", geohash(GEOHASH_LENGTH))
    is_oversized = null_to_empty("geohash").isin(
        _find_oversized_geohashes(geohashed, file_count)
    )
    salt = when(is_oversized, xxhash64("gers_id", spark_partition_id()))
    geohashed = geohashed.withColumn("_spread", salt)
    partitioned = geohashed.repartitionByRange(file_count, "geohash", "_spread")
    ordered = partitioned.drop("_spread").sortWithinPartitions("geohash")
    stored = write_parquet(ordered, files.join(output, "rows"))
    lat, lon = (when(has_position(), col(axis)) for axis in ("lat", "lon"))
    index = stored.groupBy(col("_metadata.file_name").alias("file")).agg(
        count("*").alias("row_count"),
        F.min("geohash").alias("first_geohash"),
        F.max("geohash").alias("last_geohash"),
        F.min(lat).alias("south"),
        F.min(lon).alias("west"),
        F.max(lat).alias("north"),
        F.max(lon).alias("east"),
    )
    write_parquet(index, files.join(output, "index"))
    return stored


def read_box(spark: SparkSession, store_path: str, bbox: BoundingBox) -> DataFrame:
    """Read the rows inside a bounding box, scanning only the files whose bounds intersect it."""
    intersects = (
        (col("south") <= bbox.north)
        & (col("north") >= bbox.south)
        & (col("west") <= bbox.east)
        & (col("east") >= bbox.west)
    )
    folder = files.join(store_path, "rows")
    index = spark.read.parquet(files.join(store_path, "index"))
    paths = [
        files.join(folder, row.file)
        for row in index.filter(intersects).select("file").collect()
    ]
    return spark.read.parquet(*paths or [folder]).filter(
        bbox.contains_point() & lit(bool(paths))
    )


def _find_oversized_geohashes(geohashed: DataFrame, file_count: int) -> list[str]:
    """Return exactly the geohashes with more rows than the average file (fewer than ``file_count``)."""
    counts = geohashed.groupBy(null_to_empty("geohash")).count()
    return [
        row[0]
        for row in counts.filter(
            col("count") * file_count > geohashed.count()
        ).collect()
    ]
