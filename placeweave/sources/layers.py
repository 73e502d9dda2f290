"""Readers and writers for the data layers. Every writer overwrites its previous output."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count, translate, when

from placeweave import schemas
from placeweave.functions.geo import TILE_COLUMNS, is_finite
from placeweave.sources import files

# Silver and gold dataset names by output format.
SILVER_NAMES = {"parquet": "venues.parquet", "text": "venues.jsonl"}
GOLD_NAMES = {"parquet": "venues.parquet", "text": "venues.txt"}

_SIGNS_OF_OUTPUT = "{part-*,tile_lat=*}"


def check_format(output_format: str) -> None:
    """Raise ``ValueError`` unless the format is ``parquet`` or ``text``."""
    if output_format not in SILVER_NAMES:
        raise ValueError(
            f"unknown format {output_format!r}; choose from {list(SILVER_NAMES)}"
        )


def silver_path(
    output: str, output_format: str = "parquet", release: str | None = None
) -> str:
    """Return the silver output path, in a release subdirectory if ``release`` is given."""
    return files.join(
        output, "silver", *filter(None, [release]), SILVER_NAMES[output_format]
    )


def gold_path(
    output: str, output_format: str = "parquet", release: str | None = None
) -> str:
    """Return the gold output path, in a release subdirectory if ``release`` is given."""
    return files.join(
        output, "gold", *filter(None, [release]), GOLD_NAMES[output_format]
    )


def read_parquet(
    spark: SparkSession, path: str, dataset_name: str = "source"
) -> DataFrame:
    """Read a Parquet file, directory or glob; raise ``FileNotFoundError`` if nothing matches."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{dataset_name} not found: {path}")
    return spark.read.parquet(str(path))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    _overwrite_writer(df, path).parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def write_and_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write a DataFrame as Parquet, counting its rows in the same pass."""
    observation = Observation()
    written_df = write_parquet(df.observe(observation, count("*").alias("rows")), path)
    return written_df, observation.get["rows"]


def write_tiles(df: DataFrame, path: str, *, keep_other_tiles: bool = False) -> None:
    """Write Parquet partitioned by tile. Each input partition writes one file per tile it holds."""
    writer = _overwrite_writer(df, path).partitionBy(*TILE_COLUMNS)
    mode = "dynamic" if keep_other_tiles else "static"
    writer.option("partitionOverwriteMode", mode).parquet(str(path))


def write_silver(
    silver: DataFrame, path: str, output_format: str = "parquet"
) -> DataFrame:
    """Write the silver layer as Parquet, or as JSON Lines for the ``text`` format.

    JSON numbers cannot represent NaN or infinity. These values are written as quoted strings so
    that both formats produce the same gold layer.
    """
    check_format(output_format)
    if output_format == "parquet":
        return write_parquet(silver, path)
    _overwrite_writer(silver, path).option("ignoreNullFields", "false").json(str(path))
    return read_silver(silver.sparkSession, path, output_format)


def export_silver_json(silver: DataFrame, path: str) -> DataFrame:
    """Export silver as JSON Lines for other tools, replacing non-finite coordinates with null."""
    finite_coords = {axis: when(is_finite(axis), col(axis)) for axis in ("lat", "lon")}
    return write_silver(silver.withColumns(finite_coords), path, "text")


def read_silver(
    spark: SparkSession, path: str, stored_format: str | None = None
) -> DataFrame:
    """Read silver with its declared schema. A ``.jsonl`` path defaults to the ``text`` format."""
    path = str(path).rstrip("/")
    if not files.exists(spark, path):
        raise FileNotFoundError(f"silver not found: {path}")
    is_text = stored_format == "text" if stored_format else path.endswith(".jsonl")
    reader = spark.read.schema(schemas.SILVER)
    return reader.json(path, mode="FAILFAST") if is_text else reader.parquet(path)


def write_gold(gold: DataFrame, path: str, output_format: str = "parquet") -> DataFrame:
    """Write gold as Parquet, or only its descriptions, one per line, for the ``text`` format."""
    check_format(output_format)
    if output_format == "parquet":
        return write_parquet(gold, path)
    _overwrite_writer(gold.select(translate("gold_text", "\r\n", "  ")), path).text(
        str(path)
    )
    return read_gold(gold.sparkSession, path, output_format)


def read_gold(
    spark: SparkSession, path: str, stored_format: str = "parquet"
) -> DataFrame:
    """Read the gold layer. The ``text`` format contains only ``gold_text``."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"gold not found: {path}")
    if stored_format == "text":
        return spark.read.text(str(path), lineSep="\n").toDF("gold_text")
    return spark.read.schema(schemas.GOLD).parquet(str(path))


def _overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer.

    To guard against mistyped paths, reject non-empty directories that hold no previous output.
    """
    spark = df.sparkSession
    has_visible_files = files.exists(spark, files.join(path, "[!._]*"))
    if has_visible_files and not files.exists(
        spark, files.join(path, _SIGNS_OF_OUTPUT)
    ):
        raise ValueError(f"refusing to replace {path}, which is not an earlier output")
    return df.write.mode("overwrite")
