"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.block_search import build_index, quantize, search
from almoner.llm.clustering import cluster_vectors, quantize_embeddings
from almoner.llm.divergence import audit_sources
from almoner.llm.frames import sanitize_text
from almoner.llm.language_id import identify_languages, train_language_models
from almoner.llm.line_dedup import drop_frequent_lines
from almoner.llm.mixing import plan_mix, smoothed_marginals
from almoner.llm.near_duplicates import near_duplicate_groups
from almoner.llm.packing import pack
from almoner.llm.quality_model import score_quality, train_quality_model
from almoner.llm.quality_rules import evaluate_documents
from almoner.llm.repeated_text import remove_repeated_text
from almoner.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, find_secrets
from almoner.llm.text_units import Splitter
from almoner.llm.tokenization import tokenize_pieces
from almoner.llm.url_filter import UrlRule, evaluate_urls
from almoner.sources.locations import Location

# Domains and path prefixes to allow in or block from the corpus.
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 4096

_MIN_PARTITION_BYTES = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. A single file too small to split is repartitioned to avoid using only one core."""
    documents = read_corpus_table(spark, data_dir, "documents")
    path = Location(spark, data_dir) / "documents.parquet"
    if path.is_file() and _MIN_PARTITION_BYTES < path.size() < _ROW_GROUP_BYTES:
        return documents.repartition(spark.sparkContext.defaultParallelism)
    return documents


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a checksum of the known-pattern matches."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product, excluding itself."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts that share 85% of their five-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir), threshold=0.85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines of any length and duplicate passages from each document, keeping first occurrences.

    Within a line, a span of at least 30 words is removed if its sentences or phrases have occurred earlier.
    Passages over 50 words are removed from every later copy, at any position, leaving at most ten words at each end.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_text(
        documents, Splitter("sentence", phrase_words=11, whole_lines=True), min_words=30
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels from training."""
    documents = read_documents(spark, data_dir)
    model = train_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    return evaluate_documents(read_documents(spark, data_dir))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half the tokens, upweighting small groups. Return each document's probability and selection flag."""
    documents = read_documents(spark, data_dir)
    return plan_mix(documents, smoothed_marginals(documents.columns))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, along with the matching rule."""
    return evaluate_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = read_documents(spark, data_dir)
    predictions = identify_languages(
        documents, train_language_models(documents.filter(~_is_holdout()))
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum in place of token ids."""
    documents = read_documents(spark, data_dir)
    chunks = tokenize_pieces(documents, TOKENIZER, END_OF_DOCUMENT, SEQUENCE_LENGTH)
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_LENGTH,
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster (k=16, three iterations), with the inertia and a centroid checksum."""
    vectors = quantize_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), dimensions=64, scale=64
    )
    clustering = cluster_vectors(vectors, k=16, updates=3)
    clusters = clustering.clusters.selectExpr(
        "cluster",
        "try_cast(inertia AS BIGINT) AS cluster_inertia",
        "try_cast(sum(inertia) OVER () AS BIGINT) AS inertia",
        "sha2(array_join(CAST(centroid AS ARRAY<STRING>), ','), 256) AS centroid_sha256",
    )
    members = clustering.members.join(F.broadcast(clusters), "cluster")
    return members.select("vec_id", "cluster", "distance", *clusters.columns[1:])


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from every other in its language, and its 200 most overrepresented terms."""
    return audit_sources(
        read_documents(spark, data_dir), min_documents=3, top_terms=200
    )


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents. Return per-document line counts and a checksum of the cleaned text."""
    cleaned = drop_frequent_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), min_documents=10
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(sanitize_text(), 256).alias("kept_sha256"),
    )


def _is_holdout() -> Column:
    """Return a predicate that selects a 20% holdout set by hashing ``doc_id``. It is false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
