"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. See :mod:`backflow.llm` and its operators for
how nulls, duplicate rows, extra columns and empty tables are handled.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backflow.llm import queries
from backflow.llm.exact_dedup import drop_exact_copies
from backflow.llm.simhash import drop_near_copies
from backflow.session import build_session, materialize

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return queries.train_default_classifier(spark, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of equal texts, keep the one with the smallest id."""
    return drop_exact_copies(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each group of texts with close SimHash fingerprints, keep the one with the smallest id."""
    return drop_near_copies(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, drop or truncate documents to meet each source's target. Copies share an ID."""
    mixed_df = queries.build_default_mix(docs).documents()
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_token_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Split each document into token ID sequences whose lengths are powers of two.

    Executor heaps have reached their maximum size by this stage, and Python workers use additional
    memory. To limit that overhead, use small Arrow batches unless a size is already configured.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "8m")
    return queries.build_default_sequences(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", resample_sources),
    ("packing", pack_token_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the sequences, partitioned by length bucket."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    sequences = run(build_session("corpus pipeline"), args.tables)
    sequences.write.partitionBy("bucket").parquet(args.output)


if __name__ == "__main__":
    main()
