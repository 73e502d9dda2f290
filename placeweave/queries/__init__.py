"""Predefined queries: each takes a SparkSession and a data directory, and returns a DataFrame.

The directory contains the input tables as ``<name>.parquet``. A query runs one job or report with
its default settings and writes any output under ``spark.checkpoint.dir``. To use other paths or
settings, call the wrapped function directly.

The companion ``*_sql.py`` modules contain reference implementations in plain DuckDB SQL, which the
tests use to verify the query results.
"""

AREAS = (
    "ingest",
    "venues",
    "matching",
    "reports",
    "spatial",
    "updates",
    "streams",
    "semantic",
    "learning",
)
