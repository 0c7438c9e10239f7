"""Heuristic quality rules for documents and their hosts, implemented in pure Spark SQL.

A host is rejected entirely if most of its documents fail the rules. Its failure rate is first shrunk towards a
beta prior fitted across all hosts, so that a small host is not rejected because of one or two pages.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.frames import WORD_PATTERN, let, unpack_struct, sanitize_text
from almoner.operators.joins import lookup_join, with_scalar_columns
from almoner.sources.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum failure rate allowed per host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.25
    max_dup_line_share: float = 0.4
    mean_word_length: tuple[float, float] = (2, 20)
    max_host_failure_rate: float = 0.5
    # Minimum and maximum weight of the prior, as an equivalent number of documents.
    prior_strength: tuple[float, float] = (5, 1000)

    def base_failed(self) -> Column:
        """Return a predicate for documents that are too short or too repetitive."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def failed(self) -> Column:
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.max_dup_line_share * F.col("n_lines"))
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def evaluate_documents(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    host_col: str = "source",
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols``, the ``METRIC_COLUMNS`` and the following results for each document:

    - ``base_failed`` and ``failed``: whether it is too short or repetitive, and whether it fails any rule.
    - ``host_failure_rate`` and ``host_rejected``: its host's smoothed failure rate, and whether the host is rejected.
    - ``kept``: whether both the document and its host pass.

    Null or empty text has no words and fails. Rows with a null host are evaluated on their text alone. Duplicate
    rows are each counted and returned, regardless of id. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    evaluated = _apply_quality_rules(documents, rules, host_col, keep_cols)
    result_cols = (
        "base_failed",
        "kept",
        "failed",
        "host_failure_rate",
        "host_rejected",
    )
    return unpack_struct(evaluated, "document", *METRIC_COLUMNS, *result_cols)


def filter_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all columns unchanged."""
    return unpack_struct(
        _apply_quality_rules(documents, rules, host_col, ["*"]).filter("kept"),
        "document",
    )


def evaluate_hosts(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate per-document ``host, failed`` rows into ``host, host_failure_rate, host_rejected``.

    The prior is fitted to the host failure rates by the method of moments, corrected for sampling variance. Hosts
    are weighted equally so that a very large one does not dominate. The prior can only prevent a rejection: a host
    is rejected if both its raw and smoothed rates exceed the threshold.
    """
    host_stats = (
        doc_results.dropna(subset="host")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.avg(F.col("failed").cast("double")).alias("rate"),
        )
    )
    mean = F.avg("rate")
    sampling_noise = F.avg(1 / F.col("documents"))
    correlation = F.try_divide(
        F.try_divide(F.var_samp("rate"), mean * (1 - mean)) - sampling_noise,
        1 - sampling_noise,
    )
    min_strength, max_strength = map(F.lit, rules.prior_strength)
    strength = F.least(
        F.when(correlation > 0, F.greatest(1 / correlation - 1, min_strength)),
        max_strength,
    )
    prior = host_stats.agg(mean.alias("mean"), strength.alias("strength"))

    smoothed_rate = F.expr(
        "(rate * documents + mean * strength) / (documents + strength)"
    )
    is_rejected = F.least(smoothed_rate, "rate") > rules.max_host_failure_rate
    return with_scalar_columns(host_stats, prior).select(
        "host",
        smoothed_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the ``METRIC_COLUMNS`` and ``n_lines``, computed per row over the full text.

    Only lines containing a word are counted. ``n_dup_lines`` counts lines that duplicate an earlier one.
    ``n_repeat_words`` counts words covered by any repeated word 5-gram, including its first occurrence.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def _apply_quality_rules(
    documents: DataFrame, rules: QualityRules, host_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Apply document and host rules. Metrics are materialized once for both the host aggregation and the join."""
    passthrough_cols = F.struct(*keep_cols).alias("document"), F.col(host_col).alias(
        "host"
    )
    texts = documents.select(*passthrough_cols, sanitize_text().alias("text"))
    metrics = materialize(
        texts.select(
            "document", "host", F.inline(F.array(compute_text_metrics(F.col("text"))))
        )
    )
    results = metrics.withColumns(
        {"base_failed": rules.base_failed(), "failed": rules.failed()}
    )
    joined = lookup_join(
        results, materialize(evaluate_hosts(results, rules)), "host"
    ).fillna({"host_rejected": False})
    return joined.withColumn("kept", F.expr("NOT (failed OR host_rejected)"))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sort by hash first, and compare text only where hashes match."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    packed_keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), pack_hash_and_start
    )
    candidates = _filter_duplicate_keys(
        packed_keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, resolve_ngram), lambda candidate: candidate["text"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_keys(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the leading part of their sort order."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            key, prev_key, next_key = map(
                key_fn, (item, F.get(sorted_items, i - 1), F.get(sorted_items, i + 1))
            )
            return (key == prev_key) | (key == next_key)

        return F.filter(sorted_items, has_duplicate)

    return let(F.sort_array(items), keep_adjacent_duplicates)
