"""Classify whether a place and a nearby POI are the same venue, using hand-labeled pairs."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    least,
    lit,
    log1p,
    struct,
)

from placeweave.conflation.matches import (
    MATCH_RADIUS_M,
    NEIGHBOURHOOD_RADIUS_M,
    drop_null_keys,
    find_radius_matches,
)
from placeweave.conflation.names import place_address, poi_address
from placeweave.conflation.standardize import standardize_places, standardize_pois
from placeweave.conflation.verdicts import PAIR_KEY, build_labeled_pairs
from placeweave.functions.similarity import jaro_winkler, trigram_cosine
from placeweave.functions.text import normalize_name, empty_to_null
from placeweave.learning import binary
from placeweave.schemas import with_optional_columns
from placeweave.session import choose_partition_count, run_concurrently
from placeweave.sources import files
from placeweave.sources.layers import write_parquet
from placeweave.sources.scratch import checkpoint


def classify_matches(
    labels: DataFrame,
    places: DataFrame,
    pois: DataFrame,
    output_path: str,
    radius_m: float = MATCH_RADIUS_M,
) -> binary.Predictions:
    """Train on the labeled pairs that are not held out, and return all labeled pairs with a score.

    Saves the model, its held-out metrics and the ``scores`` of all radius matches.
    """
    places = standardize_places(with_optional_columns(places, {"address": "string"}))
    pois = standardize_pois(with_optional_columns(pois, {"name": "string"}))
    spark = places.sparkSession
    pairs, place_attrs, poi_attrs = run_concurrently(
        spark,
        lambda: _pairs(labels, places, pois, radius_m),
        lambda: _distinct_attributes(
            places, "gers_id", "place", kind=col("category"), **place_address()
        ),
        lambda: _distinct_attributes(
            pois, "osm_id", "poi", kind=col("amenity"), **poi_address()
        ),
    )
    numeric_cols = _numeric_features()
    categorical_cols = _categorical_features()
    features = (
        pairs.join(place_attrs, "gers_id", "left")
        .join(poi_attrs, "osm_id", "left")
        .repartition(choose_partition_count(places, pois), *PAIR_KEY, "place", "poi")
        .withColumns(numeric_cols | categorical_cols)
    )
    # Per pair, take each numeric feature's max and the categorical features of the best name match.
    pair_features = features.groupBy(*pairs.columns).agg(
        *(F.max(name).alias(name) for name in numeric_cols),
        *(
            F.max(struct("name_spelling", name))[name].alias(name)
            for name in categorical_cols
        ),
    )
    examples = checkpoint(pair_features.withColumn("held_out", binary.is_held_out()))
    model = binary.train(
        examples,
        FeatureHasher(inputCols=[*numeric_cols, *categorical_cols]),
        output_path,
    )
    scored = binary.with_score(model, examples).withColumn(
        "predicted", col("score") >= binary.DECISION_THRESHOLD
    )
    scores = scored.filter("label IS NULL").select(
        *PAIR_KEY, "distance_m", "score", "predicted"
    )
    labeled = scored.select(
        *PAIR_KEY, "label", "held_out", "score", "predicted"
    ).dropna(subset="label")
    metrics, _ = run_concurrently(
        spark,
        lambda: binary.evaluate(labeled, output_path),
        lambda: write_parquet(scores, files.join(output_path, "scores")),
    )
    return binary.Predictions(labeled, metrics)


def _pairs(
    labels: DataFrame, places: DataFrame, pois: DataFrame, radius_m: float
) -> DataFrame:
    """Union the labeled pairs with the radius matches, which get a null ``label``."""
    candidates = find_radius_matches(places, pois, radius_m).drop("row_no")
    return checkpoint(
        build_labeled_pairs(labels, places, pois).unionByName(
            candidates, allowMissingColumns=True
        )
    )


def _distinct_attributes(
    rows: DataFrame, key: str, alias: str, **attrs: Column
) -> DataFrame:
    """Return the distinct attribute combinations for each key, as a struct named ``alias``."""
    attrs = {"name": normalize_name("name"), **attrs}
    attr_struct = struct(
        *(empty_to_null(value).alias(name) for name, value in attrs.items())
    )
    return checkpoint(
        drop_null_keys(rows, key).select(key, attr_struct.alias(alias)).distinct()
    )


def _numeric_features() -> dict[str, Column]:
    """Return roughly unit-scale features, which are 0 where a record or attribute is missing."""
    max_distance_m = lit(NEIGHBOURHOOD_RADIUS_M)
    features = {
        "closeness": 1
        - log1p(least("distance_m", max_distance_m)) / log1p(max_distance_m),
        "both_named": isnotnull("place.name") & isnotnull("poi.name"),
        "name_spelling": jaro_winkler("place.name", "poi.name"),
        "name_overlap": trigram_cosine("place.name", "poi.name"),
        "same_number": col("place.house_number") == col("poi.house_number"),
        "other_number": col("place.house_number") != col("poi.house_number"),
        "street_spelling": jaro_winkler("place.street", "poi.street"),
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def _categorical_features() -> dict[str, Column]:
    """Return the POI amenity and its feature cross with the place category."""
    return {
        "kind": col("poi.kind"),
        "kinds": concat("place.kind", lit(" at "), "poi.kind"),
    }
