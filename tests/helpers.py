"""Result comparison helpers and single-machine reference implementations of core algorithms."""

from __future__ import annotations

import itertools
import math
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEGREES_PER_METRE = 180 / math.pi / 6_371_000
"""One metre along a meridian, in degrees."""


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def write_rows(path: Path, rows, schema: str) -> str:
    """Write tuples to a Parquet file with the given DDL schema and return its path."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)
    return str(path)


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    if isinstance(result, DataFrame):
        return [tuple(row) for row in result.collect()]
    return [tuple(row.values()) for row in result.to_pylist(maps_as_pydicts="strict")]


def assert_same_rows(result: DataFrame, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    if isinstance(expected, DataFrame | pa.Table):
        assert result.columns == expected.schema.names
        expected = to_tuples(expected)
    actual_rows = sorted(map(_normalize_value, to_tuples(result)), key=_sort_key)
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or left == tuple(
            map(_approx_if_float, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def haversine(lat, lon, other_lat, other_lon) -> float:
    """Return the great-circle distance in metres, or infinity for null or non-finite inputs."""
    coords = lat, lon, other_lat, other_lon
    if None in coords or not all(map(math.isfinite, coords)):
        return math.inf
    lat_term = math.sin(math.radians(other_lat - lat) / 2) ** 2
    lon_term = math.sin(math.radians(other_lon - lon) / 2) ** 2
    hav_angle = (
        lat_term
        + math.cos(math.radians(lat)) * math.cos(math.radians(other_lat)) * lon_term
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(max(hav_angle, 0), 1)))


def jaro_winkler(one: str, other: str) -> float:
    window = max(max(len(one), len(other)) // 2 - 1, 0)
    matched_indices, matched_chars = set(), []
    for i, char in enumerate(one):
        candidates = range(max(0, i - window), min(len(other), i + window + 1))
        match_index = next(
            (j for j in candidates if other[j] == char and j not in matched_indices),
            None,
        )
        if match_index is not None:
            matched_indices.add(match_index)
            matched_chars.append(char)
    if not matched_chars:
        return 0.0
    n_matches = len(matched_chars)
    transpositions = (
        sum(char != other[j] for char, j in zip(matched_chars, sorted(matched_indices)))
        // 2
    )
    jaro = (
        n_matches / len(one)
        + n_matches / len(other)
        + (n_matches - transpositions) / n_matches
    ) / 3
    prefix_len = len(os.path.commonprefix([one[:4], other[:4]]))
    return jaro + 0.1 * prefix_len * (1 - jaro) if round(jaro, 9) > 0.7 else jaro


def connected_components(edges) -> set[frozenset]:
    """Return the connected components that have more than one node."""
    component_by_node = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in (src, dst)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    components = {
        id(members): members for members in component_by_node.values()
    }.values()
    return {frozenset(members) for members in components if len(members) > 1}


def greedy_match(pairs) -> list[tuple]:
    """Select one-to-one matches in input order, skipping pairs with an already matched side."""
    matched_left = set()
    matched_right = set()
    matches = []
    for pair in pairs:
        if pair[0] not in matched_left and pair[1] not in matched_right:
            matched_left.add(pair[0])
            matched_right.add(pair[1])
            matches.append(pair)
    return matches


class Interruption(Exception):
    """Raised to simulate a crash."""


def inject_failure(
    monkeypatch, target, name: str, call_no: int = 1, when=lambda *_: True
) -> None:
    """Patch a function to raise on call ``call_no``, counting only calls that satisfy ``when``."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if when(*args) and next(call_counter) == call_no:
            raise Interruption(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, with untruncated scan filters and columns."""
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


@contextmanager
def shuffled(spark) -> Iterator[SimpleNamespace]:
    """Yield shuffle and scan metrics that are populated when the block exits.

    ``rows`` and ``bytes`` measure shuffle writes; ``scanned`` counts rows read from files.
    Automatic broadcast joins are disabled inside the block to simulate large tables.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace(rows=0, bytes=0, scanned=0)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        yield metrics
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = store.lastStageAttempt(stage_id)
        metrics.rows += stage.shuffleWriteRecords()
        metrics.bytes += stage.shuffleWriteBytes()
        metrics.scanned += stage.inputRecords()


def snapshot_mtimes(directory) -> dict[str, int]:
    """Map each file under ``directory`` to its modification time in nanoseconds."""
    paths = filter(Path.is_file, Path(directory).rglob("*"))
    return {str(path): path.stat().st_mtime_ns for path in paths}


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            sorted((key, _normalize_value(item)) for key, item in value.items())
        )
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return round(value.timestamp() * 1e6)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]


def _approx_if_float(value):
    if isinstance(value, tuple):
        return tuple(map(_approx_if_float, value))
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
