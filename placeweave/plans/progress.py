"""Checkpointing for resumable multi-step jobs."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from placeweave.sources import files
from placeweave.sources.scratch import temporary_pins

log = logging.getLogger(__name__)


class StepCheckpoint:
    """Persist a job's finished ``steps``. Saved progress applies only if ``options`` are identical."""

    def __init__(
        self, spark: SparkSession, path: str, options: str, steps: Sequence[str]
    ) -> None:
        self._spark = spark
        self._path = path
        self._options = options
        self._steps = steps
        state = files.read_metadata(spark, path)
        self._finished = state["finished"] if state and state["job"] == options else []

    def due(self, selected_steps: Collection[str], resume: bool) -> list[str]:
        """Return the selected steps in pipeline order, skipping finished ones if ``resume`` is set."""
        unknown = [step for step in selected_steps if step not in self._steps]
        if unknown:
            raise ValueError(
                f"unknown step {unknown[0]!r}; choose from {list(self._steps)}"
            )
        skipped = self._finished if resume else []
        return [
            step
            for step in self._steps
            if step in selected_steps and step not in skipped
        ]

    @contextmanager
    def running(self, step: str) -> Iterator[None]:
        """Invalidate a step and all downstream steps, then mark it finished if the block succeeds."""
        log.info("running step %s", step)
        upstream_steps = self._steps[: self._steps.index(step)]
        self._store([name for name in self._finished if name in upstream_steps])
        with temporary_pins(self._spark):
            yield
        self._store([*self._finished, step])

    def _store(self, finished: list[str]) -> None:
        self._finished = finished
        files.write_note(
            self._spark, self._path, {"job": self._options, "finished": finished}
        )
