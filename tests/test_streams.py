"""Tests that every streaming job recovers from a crash without losing or duplicating rows."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from placeweave import schemas
from placeweave.queries import streams_sql
from placeweave.queries.data import table_path, table
from placeweave.sources import files
from placeweave.streaming import batches, edits, responses, silver
from tests.helpers import Interruption, assert_same_rows, run_sql

CHANGES = ("poi_changes", schemas.POI_CHANGES)
RESPONSES = ("map_responses", schemas.MAP_RESPONSES)

# Maps each job to its reference SQL and inputs: a name for a static table, (name, schema) for a stream.
JOBS = {
    edits.land_changes: (streams_sql.STREAM_CHANGE_DEDUP, CHANGES),
    edits.track_edit_rates: (streams_sql.STREAM_TILE_EDIT_RATES, CHANGES),
    edits.track_bursts: (streams_sql.STREAM_TILE_EDIT_BURSTS, CHANGES),
    edits.track_moves: (streams_sql.STREAM_POI_MOVES, CHANGES),
    responses.track_sightings: (streams_sql.STREAM_RESPONSE_INGEST, RESPONSES),
    responses.find_stale_responses: (
        streams_sql.STREAM_STALE_RESPONSES,
        RESPONSES,
        CHANGES,
    ),
    silver.enrich_arrivals: (
        streams_sql.STREAM_PLACE_ENRICH,
        ("places", schemas.PLACES),
        "pois",
    ),
    silver.keep_matches_current: (
        streams_sql.STREAM_SILVER_UPSERT,
        "places",
        "pois",
        CHANGES,
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_batch_replay_after_restart_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    def read_source(source):
        if isinstance(source, str):
            return table(spark, awkward_dir, source)
        return batches.replay(
            spark, table_path(awkward_dir, source[0]), source[1], batches=2
        )

    def fail_after_second_batch_write(*args, write_note=files.write_note):
        write_note(*args)
        if (tmp_path / "checkpoint" / "offsets" / "1").exists():
            monkeypatch.undo()
            raise Interruption

    expected_sql, *sources = JOBS[job]
    start_job = partial(job, *map(read_source, sources), str(tmp_path))
    monkeypatch.setattr(files, "write_note", fail_after_second_batch_write)
    with pytest.raises(StreamingQueryException, match="Interruption"):
        start_job().finish()
    expected = run_sql(expected_sql, awkward_dir)
    assert_same_rows(start_job().finish().select(expected.column_names), expected)


def test_malformed_responses_are_quarantined_as_files_arrive(spark, frame, tmp_path):
    feed_dir = str(tmp_path / "feed")
    output_dir = tmp_path / "output"
    # Synthetic responses: an HTML error page and truncated JSON.
    malformed_responses = [(1, "<html>busy</html>"), (2, '{"elements": [')]
    for response in malformed_responses:
        frame([response], "response_id bigint, body string").write.mode(
            "append"
        ).parquet(feed_dir)
        stream = batches.read_feed(spark, feed_dir, schemas.MAP_RESPONSES)
        assert responses.track_sightings(stream, str(output_dir)).finish().isEmpty()
    quarantined_df = spark.read.parquet(f"{output_dir}/unreadable/*")
    assert_same_rows(quarantined_df.select("response_id", "body"), malformed_responses)
