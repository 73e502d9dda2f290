"""Test how many rows PointTable reads scan and shuffle."""

from __future__ import annotations

from placeweave import session
from placeweave.sources.point_table import PointTable
from tests.helpers import DEGREES_PER_METRE, shuffled

POINTS_SCHEMA = "id bigint, lat double, lon double"


def test_proximity_read_shuffles_stored_rows_once(spark, frame, tmp_path, monkeypatch):
    table = PointTable(spark, str(tmp_path), POINTS_SCHEMA, ["id"], 50)
    table.replace(
        frame(
            [(n, 10 + n * DEGREES_PER_METRE, 10.0) for n in range(2_000)], POINTS_SCHEMA
        )
    )
    table.upsert(
        frame([(1, 40.0, 40.0), (1_999, 10.0, 10.0)], POINTS_SCHEMA),
        remove=spark.range(2, 3),
    )
    monkeypatch.setattr(session, "SMALL_INPUT_BYTES", -1)
    with shuffled(spark) as metrics:
        actual_ids = {
            row.id
            for row in table.around(frame([(0, 10.0, 10.0)], POINTS_SCHEMA)).collect()
        }
    assert actual_ids >= {0, *range(3, 50), 1_999} and not actual_ids & {1, 2, 1_998}
    assert 0 < metrics.rows < 2_200


def test_subsequent_proximity_read_scans_stored_rows_once(
    spark, frame, tmp_path, monkeypatch
):
    table = PointTable(spark, str(tmp_path), POINTS_SCHEMA, ["id"], 50)
    query_points = [(0, 10.0, 10.0)]
    table.replace(
        frame(
            [(n, 10 + n * DEGREES_PER_METRE, 10.0) for n in range(2_000)], POINTS_SCHEMA
        )
    )
    monkeypatch.setattr(session, "SMALL_INPUT_BYTES", -1)
    for deleted_id in (1, 2):
        table.upsert(
            frame(query_points, POINTS_SCHEMA),
            remove=spark.range(deleted_id, deleted_id + 1),
        )
        with shuffled(spark) as metrics:
            actual_ids = {
                row.id
                for row in table.around(frame(query_points, POINTS_SCHEMA)).collect()
            }
    assert actual_ids >= {0, *range(3, 50)} and not actual_ids & {1, 2}
    assert 2_000 <= metrics.scanned < 2_100
