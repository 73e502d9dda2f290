"""From raw documents to training tokens: two quality filters, near copies, benchmarks, BPE.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also
contains ``labels`` and ``benchmark``. Every stage but the last returns a subset of its input rows
with the ``documents`` schema; extra columns are dropped to avoid name collisions. All columns are
nullable, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from placeweave.llm.batches import configure_arrow_batch_size
from placeweave.llm.decontamination import drop_contaminated, find_contamination
from placeweave.llm.queries import with_quality, with_rule_verdicts, with_tokens
from placeweave.llm.simhash import drop_near_duplicates
from placeweave.queries.data import table
from placeweave.session import session_builder, ensure_min_parallelism
from placeweave.sources.layers import write_parquet
from placeweave.sources.scratch import checkpoint, temporary_pins

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep texts that have words and a quality probability >= 0.5. Duplicates score the same."""
    return _select_kept_documents(
        with_quality(_prepare_documents(docs), table(spark, data_dir, "labels"))
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or dissimilar to the trusted corpus.

    Duplicates get the same result.
    """
    return _select_kept_documents(
        with_rule_verdicts(_prepare_documents(docs), table(spark, data_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each cluster (nulls last)."""
    return drop_near_duplicates(_prepare_documents(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    docs = _prepare_documents(docs)
    return drop_contaminated(
        docs, find_contamination(docs, table(spark, data_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add token ids, plus digests of the ids and the decoded text. Null texts have no ids."""
    return with_tokens(_prepare_documents(docs))


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the tokenised documents."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="the folder of the result")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    with temporary_pins(spark):
        write_parquet(run(spark, args.data), args.output)


def _prepare_documents(docs: DataFrame) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    return ensure_min_parallelism(docs.select(*DOCUMENT_COLUMNS))


def _select_kept_documents(flagged_docs: DataFrame) -> DataFrame:
    return flagged_docs.filter("kept").select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
