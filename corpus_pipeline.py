"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, pseudonymize and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve the input columns. Usage: `corpus_pipeline.py DATA_DIR OUTPUT`.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.llm import (
    bpe,
    decontamination,
    near_duplicates,
    pii,
    quality_rules,
    tables,
)
from spinmart.llm.vocabulary import default_vocabulary
from spinmart.session import build_session
from spinmart.storage.scratch import Scratch, materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality threshold or have null or empty text."""
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or edited benchmark item. Rows with null text are kept."""
    return decontamination.drop_contaminated(docs, tables.benchmark(spark, sf_dir))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute `n_chars`. No rows are dropped."""
    return pii.pseudonymize(docs, pii.get_secret_key(spark)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, a token count and a round-trip check. Null text produces no tokens."""
    return bpe.with_tokens(docs, default_vocabulary())


STAGES = [
    ("quality_rules", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymize),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = tables.documents(spark, sf_dir)
    *upstream_stages, (final_name, final_stage) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline on a data folder and write its result to a new one."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
