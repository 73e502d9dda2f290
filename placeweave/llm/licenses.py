"""License detection by diagonal voting.

Each document's word trigrams are joined by hash to their positions in the templates. Within a copy
of a template, all matches have the same offset, or diagonal, and each inserted or deleted word
shifts the later matches by one. Matches are therefore counted as votes per diagonal and pooled
across neighbouring diagonals. The span of each winning diagonal is then verified against the
template by word-level edit distance. Only matches and documents with candidate spans are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    decode,
    expr,
    flatten,
    greatest,
    levenshtein,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from placeweave.llm.frames import (
    MAX_BROADCAST_ROWS,
    with_lookup_columns,
    document_key,
    filter_by_keys,
    literal_table,
)
from placeweave.llm.license_templates import TEMPLATE_SCHEMA, TEMPLATES, LicenseTemplate
from placeweave.llm.words import (
    WORD_PATTERN,
    extract_lowercase_words,
    pattern_windows,
    sliding_windows,
    text_or_empty,
)
from placeweave.schemas import require_columns
from placeweave.sources.scratch import checkpoint

NGRAM_SIZE = 3
# Maximum number of inserted or deleted words between diagonals whose votes are pooled.
MAX_DRIFT = 16
MAX_TEMPLATE_CHARS = 100_000


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add ``n_words``, ``license_spans``, their sorted ``licenses`` and a ``license_score``.

    Each span has zero-based word offsets ``start`` and ``end`` (exclusive), the ``template`` name,
    its ``label`` and a ``similarity`` of 1 - edit distance / template word count. The score is the
    highest similarity. Words are compared without punctuation and with A-Z lower-cased.

    Every occurrence of an exact template is reported, including overlapping ones. Texts without a
    match, such as null or empty ones, get empty lists and a score of 0. Rows are keyed by id and
    text, so null and duplicate ids are safe. The templates are broadcast, and a ``ValueError`` is
    raised if they are too long.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    sizes = [len(template.text) for template in templates]
    if (
        max(sizes, default=0) > MAX_TEMPLATE_CHARS
        or sum(sizes) > 2 * MAX_BROADCAST_ROWS
    ):
        raise ValueError(
            "the templates are too long; scan for fewer or shorter ones at a time"
        )
    templates_df = literal_table(docs.sparkSession, templates, TEMPLATE_SCHEMA)
    templates_df = checkpoint(
        templates_df.withColumn("template_no", monotonically_increasing_id())
        .withColumn("wording", extract_lowercase_words(col("text"), WORD_PATTERN))
        .withColumn("length", size("wording"))
        .withColumn("max_edits", expr("int((1 - min_similarity) * length + 1e-9)"))
    )
    spans = _verify_candidates(
        docs,
        _select_candidates(_collect_diagonal_votes(docs, templates_df), templates_df),
        templates_df,
    )

    def build_license_columns(match: Column) -> dict[str, Column]:
        license_spans = coalesce(match.spans, array())
        return {
            "license_spans": license_spans,
            "licenses": sort_array(array_distinct(license_spans.label)),
            "license_score": coalesce(array_max(license_spans.similarity), lit(0.0)),
        }

    n_words = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return with_lookup_columns(
        docs.withColumn("n_words", n_words),
        document_key(),
        checkpoint(spans),
        build_license_columns,
    )


def _collect_diagonal_votes(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect the matched template positions as ``places`` per document, template and diagonal."""
    ngrams = pattern_windows(templates, col("template_no"), NGRAM_SIZE)
    widths = ngrams.select(collect_set(size("window"))).first()[0]
    ngram_index = ngrams.selectExpr(
        "xxhash64(window) AS hash", "key AS template_no", "start AS place"
    )
    return (
        sliding_windows(docs, document_key(), widths)
        .withColumn("hash", xxhash64("window"))
        .join(broadcast(ngram_index), "hash")
        .groupBy("key", "template_no", expr("start - place").alias("diagonal"))
        .agg(collect_set("place").alias("places"))
    )


def _select_candidates(votes: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each document's ``candidates``: spans around the top-voted diagonal of each band."""
    limits = templates.select("template_no", "length", "max_edits")
    # Scale so that neighbouring diagonals are less than 1 apart. Exact templates have no neighbours.
    scaled_diagonal = expr(f"diagonal / (least(max_edits, {MAX_DRIFT}) + 0.5D)")
    band = (
        Window.partitionBy("key", "template_no")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )

    def first_diagonal_by(*sort_keys: Column) -> Column:
        return (
            F.min(struct(*sort_keys, -size("places"), "diagonal")).over(band).diagonal
        )

    pooled_votes = votes.join(broadcast(limits), "template_no").withColumns(
        {
            "votes": size(array_distinct(flatten(collect_list("places").over(band)))),
            "leader": first_diagonal_by(),
            "start": greatest(first_diagonal_by(array_min("places")), lit(0)),
            "end": first_diagonal_by(-array_max("places")) + col("length"),
        }
    )
    # A single edit invalidates at most NGRAM_SIZE n-grams.
    has_min_votes = f"votes >= length - {NGRAM_SIZE - 1} - {NGRAM_SIZE} * max_edits"
    candidates = pooled_votes.filter(
        f"diagonal = leader AND start < end AND {has_min_votes}"
    ).groupBy("key")
    return checkpoint(
        candidates.agg(
            expr("collect_set(struct(template_no, start, end)) AS candidates")
        )
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return each document's candidate ``spans`` that are within their template's edit limit."""
    texts = docs.select(document_key().alias("key"), "text")
    texts = filter_by_keys(texts, col("key"), candidates.select("key"), "left_semi")
    passages = (
        texts.join(candidates, "key")
        .withColumn("words", extract_lowercase_words(col("text"), WORD_PATTERN))
        .selectExpr("key", "words", "inline(candidates)")
        .selectExpr(
            "key",
            "template_no",
            "start",
            "slice(words, start + 1, end - start) AS found",
        )
        .join(broadcast(templates), "template_no")
    )
    edits = levenshtein(
        _encode_words_as_chars(col("found")), _encode_words_as_chars(col("wording"))
    )
    span = expr(
        "struct(start, start + size(found) AS end, name AS template, label,"
        " 1 - edits / length AS similarity)"
    )
    verified = passages.withColumn("edits", edits).filter("edits <= max_edits")
    return verified.groupBy("key").agg(sort_array(collect_set(span)).alias("spans"))


def _encode_words_as_chars(words: Column) -> Column:
    """Encode each word's template position as one character, so string edits equal word edits."""
    positions = transform(words, lambda word: array_position("wording", word))
    codes = transform(positions, lambda position: lpad(F.hex(position), 4, "0"))
    return decode(unhex(concat_ws("", codes)), "UTF-16BE")
