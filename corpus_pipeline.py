"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input data directory. All stages except the
last preserve their input columns, including extra ones. Every stage accepts empty input.

Usage: spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.frames import materialize_and_clean_up
from almoner.llm.mixing import sample_mix, smoothed_marginals
from almoner.llm.near_duplicates import drop_near_duplicates
from almoner.llm.packing import pack
from almoner.llm.quality_rules import filter_documents
from almoner.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    TOKENIZER,
    read_documents,
)
from almoner.llm.secret_scan import redact_secrets
from almoner.llm.tokenization import tokenize_pieces
from almoner.session import build_session
from almoner.sources.scratch import scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a failing source."""
    return filter_documents(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest ID in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from the text and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, upweighting rare sources, languages and topics. A null source or language is its own group."""
    return sample_mix(docs, smoothed_marginals(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and sequence position. Null text yields only ``END_OF_DOCUMENT``."""
    chunks = tokenize_pieces(docs, TOKENIZER, END_OF_DOCUMENT, SEQUENCE_LENGTH)
    return pack(chunks.withColumn("ids_crc32", F.crc32("token_ids")), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("mixing", draw_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet``. Each result is written as Parquet and read back."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(input_dir: str, output_dir: str) -> None:
    """Write the packed chunks to a new directory and clean up the intermediate tables."""
    spark = build_session()
    with scratch_scope(spark):
        run(spark, input_dir).write.parquet(output_dir)


if __name__ == "__main__":
    sys.exit(main(*sys.argv[1:]) if len(sys.argv) == 3 else __doc__)
