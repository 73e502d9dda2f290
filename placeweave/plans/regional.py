"""Regional job: build silver and gold for one bounding box from a release and a POI source."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from placeweave.conflation.matches import MATCH_RADIUS_M
from placeweave.functions.box import DEFAULT_BBOX, BoundingBox
from placeweave.plans import ingest, publish
from placeweave.plans.progress import StepCheckpoint
from placeweave.reports.datasets import count_or_none
from placeweave.session import run_concurrently
from placeweave.sources import files, layers, releases
from placeweave.sources.releases import THEMES
from placeweave.sources.responses import read_responses

log = logging.getLogger(__name__)

STEPS = ("samples", "responses", "extract", "silver", "gold", "cleanup")

# Raw directories created by this application, keyed by application ID and the job's samples path.
_created: dict[tuple[str, str], files.TemporaryOutputs] = {}


@dataclass(frozen=True)
class Layout:
    """Paths of each layer under a regional job's output directory."""

    samples: str
    raw_pois: str
    extract: str
    combined: str
    unreadable: str
    silver: str
    gold: str
    progress: str

    @classmethod
    def under(cls, output: str, output_format: str = "parquet") -> Layout:
        """Return the layout for a job that writes to ``output``."""
        return cls(
            samples=files.join(output, "raw", "samples"),
            raw_pois=files.join(output, "raw", "pois"),
            extract=files.join(output, "raw", "poi_extract"),
            combined=files.join(output, "raw", "combined_places"),
            unreadable=files.join(output, "unreadable_responses"),
            silver=layers.silver_path(output, output_format),
            gold=layers.gold_path(output, output_format),
            progress=files.join(output, "_progress.json"),
        )


@dataclass(frozen=True)
class RegionalJob:
    """Job configuration. Invalid options are rejected on construction, before any work starts.

    Each theme is read from ``place_sources`` if listed there, otherwise from ``release`` under
    ``release_source``, using its default type unless overridden in ``feature_types``. POIs are read
    from ``poi_source`` if given, otherwise from saved ``responses``. ``limit`` caps the places per
    theme for development runs.
    """

    output: str
    release: str | None = None
    release_source: str | None = None
    place_sources: Mapping[str, str] = field(default_factory=dict)
    responses: str | None = None
    poi_source: str | None = None
    box: BoundingBox = DEFAULT_BBOX
    themes: Sequence[str] = ("places",)
    feature_types: Mapping[str, str] = field(default_factory=dict)
    limit: int | None = None
    radius_m: float = MATCH_RADIUS_M
    output_format: str = "parquet"

    def __post_init__(self) -> None:
        releases.check_themes([*self.themes, *self.place_sources, *self.feature_types])
        layers.check_format(self.output_format)

    @property
    def layout(self) -> Layout:
        """Output paths for this job's layers."""
        return Layout.under(self.output, self.output_format)


@dataclass
class RegionalResult:
    """The steps a run executed. The other fields are set by the steps that produce them."""

    steps: list[str] = field(default_factory=list)
    report: publish.ConflationReport | None = None
    gold: DataFrame | None = None
    left_over: list[str] = field(default_factory=list)


def run_regional(
    spark: SparkSession,
    job: RegionalJob,
    steps: Sequence[str] = STEPS,
    *,
    resume: bool = False,
    keep_raw: bool = False,
    report: bool = True,
) -> RegionalResult:
    """Run the selected steps in pipeline order, each reading the previous step's output.

    The run stops at the first failure and leaves the finished steps' outputs in place; ``resume``
    then skips the steps that the same job has already finished.

    The final cleanup step, disabled by ``keep_raw``, deletes the samples, the combined places and
    the extract. It deletes only directories created by this Spark application, in this call or an
    earlier one. Those of other applications are listed in ``left_over`` for their owner to delete.
    """
    progress = StepCheckpoint(spark, job.layout.progress, repr(job), STEPS)
    pending_steps = progress.due(
        set(steps) - {"cleanup"} if keep_raw else steps, resume
    )
    _check_sources(spark, job, pending_steps)

    runner = _StepRunner(spark, job, report)
    for step in pending_steps:
        with progress.running(step):
            getattr(runner, step)()
        runner.result.steps.append(step)
    return runner.result


def count_layers(
    spark: SparkSession,
    output: str,
    output_format: str = "parquet",
    feature_types: Mapping[str, str] | None = None,
) -> dict[str, int | None]:
    """Return the row count of each layer, with ``None`` for missing or unreadable layers."""
    layout = Layout.under(output, output_format)
    readers = {
        "samples": lambda: ingest.combine_samples(
            spark, layout.samples, THEMES, feature_types
        ),
        "combined": lambda: layers.read_parquet(spark, layout.combined),
        "raw_pois": lambda: layers.read_parquet(spark, layout.raw_pois),
        "poi_extract": lambda: layers.read_parquet(spark, layout.extract),
        "silver": lambda: layers.read_silver(spark, layout.silver),
        "gold": lambda: layers.read_gold(spark, layout.gold, output_format),
    }
    return {layer: count_or_none(layer, reader) for layer, reader in readers.items()}


def clean_up(spark: SparkSession, job: RegionalJob) -> DataFrame:
    """Run only the cleanup step and return each layer's row count before and after it."""
    count_args = spark, job.output, job.output_format, job.feature_types
    counts_before = count_layers(*count_args)
    run_regional(spark, job, ["cleanup"])
    rows = [
        (layer, counts_before[layer], count is None, count)
        for layer, count in count_layers(*count_args).items()
    ]
    schema = "layer string, rows_before bigint, removed boolean, rows_after bigint"
    return spark.createDataFrame(rows, schema)


def check_layers(
    spark: SparkSession,
    output: str,
    output_format: str = "parquet",
    feature_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Reconcile row counts across a finished run's layers to detect dropped or duplicated places.

    A missing or unreadable layer has a null count, and checks that depend on it are also null.
    """
    column_by_layer = {
        "samples": "sample_rows",
        "combined": "combined_rows",
        "poi_extract": "poi_rows",
        "silver": "silver_rows",
        "gold": "gold_rows",
    }
    row_counts = count_layers(spark, output, output_format, feature_types)
    count_cols = (
        lit(row_counts[layer]).cast("bigint").alias(name)
        for layer, name in column_by_layer.items()
    )
    checks = {
        "silver_equals_sample": col("silver_rows") == col("sample_rows"),
        "gold_equals_silver": col("gold_rows") == col("silver_rows"),
    }
    return spark.range(1).select(*count_cols).withColumns(checks)


def _check_sources(spark: SparkSession, job: RegionalJob, steps: Sequence[str]) -> None:
    """Fail fast if a source required by any of the steps is missing."""
    required_sources = {}
    if "samples" in steps:
        for theme in job.themes:
            required_sources[f"source of theme {theme!r}"] = job.place_sources.get(
                theme, job.release_source
            )
            if theme not in job.place_sources:
                releases.release_id(job.release)
    if job.poi_source and "extract" in steps:
        required_sources["POI source"] = job.poi_source
    elif not job.poi_source and "responses" in steps:
        required_sources["POI source or map responses"] = job.responses
    for source_name, path in required_sources.items():
        if not path:
            raise ValueError(f"no {source_name} given")
        if not files.exists(spark, path):
            raise FileNotFoundError(f"{source_name} not found: {path}")
    if "samples" in steps and set(job.themes) - set(job.place_sources):
        releases.check_release(spark, job.release_source, job.release)


class _StepRunner:
    """Execute the steps of a run. Each step is implemented by the method of the same name."""

    def __init__(self, spark: SparkSession, job: RegionalJob, report: bool) -> None:
        self.spark = spark
        self.job = job
        self.layout = job.layout
        self.report = report
        owner_key = spark.sparkContext.applicationId, self.layout.samples
        self.temporary = _created.setdefault(owner_key, files.TemporaryOutputs(spark))
        self.result = RegionalResult()

    def samples(self) -> None:
        run_concurrently(
            self.spark,
            *(partial(self._sample, theme) for theme in set(self.job.themes)),
        )

    def _sample(self, theme: str) -> None:
        feature_type = self.job.feature_types.get(theme)
        self.temporary.claim(
            ingest.sample_folder(self.layout.samples, theme, feature_type)
        )
        ingest.ingest_theme(
            self.spark,
            self.layout.samples,
            theme,
            release_source=self.job.release_source,
            release=self.job.release,
            feature_type=feature_type,
            source=self.job.place_sources.get(theme),
            box=self.job.box,
            limit=self.job.limit,
        )

    def responses(self) -> None:
        if not self.job.poi_source:
            responses_df = read_responses(self.spark, self.job.responses)
            output_paths = self.layout.raw_pois, self.layout.unreadable
            ingest.ingest_responses(responses_df, *output_paths, self.job.box)

    def extract(self) -> None:
        source = self.job.poi_source or self.layout.raw_pois
        ingest.store_extract(
            self.spark, source, self.temporary.claim(self.layout.extract)
        )

    def silver(self) -> None:
        published = publish.publish_silver_of_samples(
            self.spark,
            self.layout.samples,
            self.layout.extract,
            self.temporary.claim(self.layout.combined),
            self.layout.silver,
            self.job.radius_m,
            self.job.output_format,
            themes=self.job.themes,
            feature_types=self.job.feature_types,
            report=self.report,
        )
        if published is None:
            raise FileNotFoundError(
                f"no sample under {self.layout.samples}; run that step first"
            )
        self.result.report = published.report

    def gold(self) -> None:
        self.result.gold = publish.publish_gold(
            self.spark, self.layout.silver, self.layout.gold, self.job.output_format
        )

    def cleanup(self) -> None:
        self.temporary.remove()
        raw_patterns = (
            files.join(self.layout.samples, "*"),
            self.layout.combined,
            self.layout.extract,
        )
        self.result.left_over = [
            path
            for pattern in raw_patterns
            for path in files.matching(self.spark, pattern)
        ]
        for path in self.result.left_over:
            log.warning("not created by this application, so left in place: %s", path)
