"""Semantic id pipeline for a release: build gold, embed it, train a quantizer and encode tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placeweave.plans import continent
from placeweave.plans.progress import StepCheckpoint
from placeweave.semantic import quantizer, training
from placeweave.semantic.embedding import Encoder, embed_descriptions, embed_words
from placeweave.sources import files, layers

STEPS = ("gold", "embeddings", "model", "ids")
# Minimum relative improvement that justifies a training pass, since each scans all embeddings.
MIN_GAIN_PER_PASS = 0.005


def build_semantic_ids(
    spark: SparkSession,
    job: continent.ContinentJob,
    steps: Sequence[str] = STEPS,
    *,
    encode: Encoder = embed_words,
    name: str = "words",
    resume: bool = False,
) -> DataFrame | None:
    """Run the selected steps and return the semantic ids if ``steps`` includes ``ids``.

    Each step reads the persisted output of the previous one. The run stops at the first failure;
    use ``resume`` to skip completed steps on retry. Outputs are written under ``name``, so use a
    unique name per encoder. Its embedding cache is shared across releases, so unchanged
    descriptions are not re-embedded.
    """
    runner = _StepRunner(spark, job, encode, files.join(job.output, "semantic", name))
    progress = StepCheckpoint(spark, runner.path("_progress.json"), repr(job), STEPS)
    for step in progress.due(steps, resume):
        with progress.running(step):
            getattr(runner, step)()
    return runner.read("ids") if "ids" in steps else None


class _StepRunner:
    """Pipeline runner with one method for each name in ``STEPS``."""

    def __init__(
        self,
        spark: SparkSession,
        job: continent.ContinentJob,
        encode: Encoder,
        folder: str,
    ) -> None:
        self.spark = spark
        self.job = job
        self.encode = encode
        self.folder = folder

    def path(self, *parts: str) -> str:
        return files.join(self.folder, self.job.release, *parts)

    def read(self, name: str) -> DataFrame:
        return layers.read_parquet(self.spark, self.path(name), name)

    def gold(self) -> None:
        continent.conflate_tiles(self.spark, self.job)
        continent.merge_tiles(self.spark, self.job)

    def embeddings(self) -> None:
        gold_path = layers.gold_path(self.job.output, release=self.job.release)
        descriptions = layers.read_gold(self.spark, gold_path).select(
            "gers_id", "gold_text"
        )
        embedded = embed_descriptions(
            descriptions, files.join(self.folder, "store"), self.encode
        )
        layers.write_parquet(embedded, self.path("embeddings"))

    def model(self) -> None:
        vectors = self.read("embeddings")
        training.store_rotation(
            vectors, quantizer.even_grid(), self.path(), MIN_GAIN_PER_PASS
        )

    def ids(self) -> None:
        model = quantizer.from_model(self.read("model"))
        encoded = quantizer.encode(self.read("embeddings"), model)
        vector = quantizer.rotated("embedding", model).alias("vector")
        ids = encoded.select("gers_id", "gold_text", vector, "tokens")
        layers.write_parquet(ids, self.path("ids"))
