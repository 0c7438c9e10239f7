"""Measure how term distributions diverge between the sources of a language, and which terms contribute most.

Each source assigns every term in its language's vocabulary a smoothed probability p, scaled by 1e9. It is compared with
a reference probability q using ``floor((p - q) ** 2 / q)``, one summand of the chi-squared divergence. Integer
arithmetic keeps the result independent of partitioning. Storage is sparse: only the terms a source uses have rows, and
all other terms share a default p.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.llm.frames import sanitize_text
from almoner.llm.term_counts import GROUP, count_terms
from almoner.operators.joins import lookup_join
from almoner.operators.ranking import top_k
from almoner.sources.scratch import materialize

_FIXED_POINT_SCALE = 1_000_000_000
_MAX_SHARD_ROWS = 1_000_000


def audit_sources(
    documents: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    shard_rows: int = 10_000,
) -> DataFrame:
    """Return ``lang, source, part, item, value, rank``, ranked per source and part by descending value, then item.

    A language's vocabulary consists of the terms that occur in at least ``min_documents`` of its documents.

    - Part ``pair``: the divergence from each other source of the same language, over the full vocabulary.
    - Part ``term``: the ``top_terms`` terms most overrepresented in the source relative to its language.

    A null text, language or source is treated as an empty string, and sources with no terms are still compared. If the
    vocabulary is empty, all pairs score 0. Rows are not deduplicated, texts are not truncated, other columns are
    ignored, and empty input returns no rows. ``shard_rows`` controls task size and does not affect the result.
    """
    counts = materialize(_filter_to_vocabulary(count_terms(documents), min_documents))
    source_keys = documents.select(*(sanitize_text(name).alias(name) for name in GROUP))
    sources = materialize(_source_totals(source_keys, counts, shard_rows))
    term_probs = lookup_join(
        counts, sources, GROUP, "inner", "xxhash64(term)"
    ).withColumn("p", share("count", "n_terms"))

    by_value = [F.desc("value"), "item"]
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(*by_value))
    pairs = _compute_pairwise_divergence(term_probs, sources).withColumns(
        {"part": F.lit("pair"), "rank": rank}
    )
    overrepresented = term_probs.withColumn(
        "q", share("lang_count", "lang_terms")
    ).filter("p > q")
    terms = overrepresented.selectExpr(
        *GROUP, "'term' AS part", "term AS item", "(p - q) * (p - q) DIV q AS value"
    )
    return pairs.unionByName(top_k(terms, top_terms, by_value, GROUP)).select(
        *GROUP, "part", "item", "value", "rank"
    )


def share(count: str, total: str) -> Column:
    """Return the smoothed probability ``1 + floor(1e9 * (count + 1) / (total + vocabulary))``.

    Falls back to decimal arithmetic when the product would overflow a long.
    """

    def build_ratio_sql(scale: str) -> str:
        return f"{scale} * ({count} + 1) DIV greatest({total} + vocabulary, 1)"

    return F.expr(
        f"1 + if({count} < {2**63 // _FIXED_POINT_SCALE - 1}, {build_ratio_sql(f'{_FIXED_POINT_SCALE}L')}, {build_ratio_sql(f'{_FIXED_POINT_SCALE}BD')})"
    )


def _filter_to_vocabulary(counts: DataFrame, min_documents: int) -> DataFrame:
    """Keep terms found in at least ``min_documents`` documents, add ``lang_count`` and flag one row per term.

    Each window partition holds at most one row per source.
    """
    term_window = Window.partitionBy("lang", "term")
    totals = {
        "lang_count": F.sum("count").over(term_window),
        "lang_documents": F.sum("n_documents").over(term_window),
        "is_first": F.col("source") == F.min("source").over(term_window),
    }
    vocab_counts = counts.withColumns(totals).filter(
        F.col("lang_documents") >= min_documents
    )
    return vocab_counts.drop("n_documents", "lang_documents")


def _source_totals(
    source_keys: DataFrame, counts: DataFrame, shard_rows: int
) -> DataFrame:
    """Return each source's ``n_terms`` with its language's ``lang_terms``, ``vocabulary`` and number of ``shards``.

    A shard outputs one row per pair of sources, so with many sources its input size is increased to match.
    """
    n_sources = "count(*) OVER (PARTITION BY lang)"
    shard_size = (
        f"greatest({shard_rows}, least({n_sources} * {n_sources}, {_MAX_SHARD_ROWS}))"
    )
    combined = counts.select(*GROUP, "count", "is_first").unionByName(
        source_keys, allowMissingColumns=True
    )
    agg_exprs = (
        "coalesce(sum(count), 0) AS n_terms",
        "count_if(is_first) AS n_first",
        "count(count) AS n_rows",
    )
    return (
        combined.groupBy(*GROUP)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            *GROUP,
            "n_terms",
            "sum(n_terms) OVER (PARTITION BY lang) AS lang_terms",
            "sum(n_first) OVER (PARTITION BY lang) AS vocabulary",
            f"1 + sum(n_rows) OVER (PARTITION BY lang) DIV {shard_size} AS shards",
        )
    )


def _compute_pairwise_divergence(
    term_probs: DataFrame, sources: DataFrame
) -> DataFrame:
    """Compute the divergence of each source pair by adding up per-shard partial sums.

    Terms are hash-partitioned, so shards stay balanced even if source sizes are skewed, and no count is replicated.
    Rows with a null term give every shard each source's default p for unseen terms.
    """
    observed = term_probs.select(
        *GROUP, F.pmod(F.xxhash64("term"), "shards").alias("shard"), "term", "p"
    )
    all_shards = F.expr("explode(sequence(0, shards - 1)) AS shard")
    defaults = sources.select(*GROUP, all_shards, share("0", "n_terms").alias("p"))
    shards = observed.unionByName(defaults, allowMissingColumns=True).groupBy(
        "lang", "shard"
    )
    partial_sums = shards.applyInArrow(
        _shard_sums, "lang string, source string, item string, value long"
    )
    return partial_sums.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def _shard_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one shard's partial divergence for each pair of sources.

    Each sum first uses the other source's default q for all terms, then corrects for the terms that source uses.
    """
    shard = pa.concat_batches(list(batches))
    observed = shard.filter(shard["term"].is_valid())
    sources = shard.filter(shard["term"].is_null())
    terms = observed["term"].dictionary_encode()
    term_idx = terms.indices.to_numpy()
    source_idx = pc.index_in(observed["source"], sources["source"]).to_numpy()
    q = observed["p"].to_numpy()
    default_q = sources["p"].to_numpy()
    for source in range(len(sources)):
        p = np.full(len(terms.dictionary), default_q[source])
        p[term_idx[source_idx == source]] = q[source_idx == source]
        unique_p, p_counts = np.unique(p, return_counts=True)
        values = p_counts @ _gap(unique_p[:, None], default_q)
        np.add.at(
            values,
            source_idx,
            _gap(p[term_idx], q) - _gap(p[term_idx], default_q[source_idx]),
        )
        source_name = pa.repeat(sources["source"][source], len(sources))
        pairs = {
            "lang": sources["lang"],
            "source": source_name,
            "item": sources["source"],
            "value": values,
        }
        yield pa.record_batch(pairs).filter(np.arange(len(sources)) != source)


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.square(p - q) // q
