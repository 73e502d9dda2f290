"""Estimate dog-friendliness for the many POIs that are not tagged with it."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    map_entries,
    transform,
    when,
)

from placeweave.functions.text import is_truthy, lower, strip
from placeweave.learning import binary
from placeweave.session import ensure_min_parallelism
from placeweave.sources.responses import DOG_TAGS
from placeweave.sources.scratch import checkpoint

# Tags whose values identify a single venue and therefore do not generalize as features.
IDENTIFYING_TAGS = (
    "name",
    "phone",
    "website",
    "addr:street",
    "addr:housenumber",
    "description",
)


def estimate_dog_friendliness(pois: DataFrame, output_path: str) -> binary.Predictions:
    """Score every POI row from its amenity, name and other tags; save the model and its metrics."""
    tags = F.filter(
        map_entries("osm_tags"), lambda tag: ~lower(tag.key).isin(*DOG_TAGS)
    )
    tag_terms = transform(
        tags,
        lambda tag: concat_ws(
            "=", tag.key, when(~tag.key.isin(*IDENTIFYING_TAGS), tag.value)
        ),
    )
    terms = concat(
        array(concat_ws(" ", lit("kind"), lower("amenity"))),
        binary.words("name", "name "),
        binary.words("cuisine", "cuisine "),
        coalesce(tag_terms, array()),
    )
    label = when(strip("dog_friendly") != "", is_truthy("dog_friendly"))
    examples = checkpoint(
        ensure_min_parallelism(
            pois.withColumn("dog_friendly", col("dog_friendly").cast("string"))
        ).select(
            "row_no",
            label.alias("label"),
            (label.isNotNull() & binary.is_held_out()).alias("held_out"),
            terms.alias("terms"),
        )
    )
    model = binary.train(
        examples, HashingTF(inputCol="terms", binary=True), output_path, penalty=3e-3
    )
    scored = binary.with_score(model, examples).drop("terms")
    return binary.Predictions(scored, binary.evaluate(scored, output_path))
