"""Identify the language of a text by selecting the compression model that encodes it in the fewest bits."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.frames import let, unpack_struct, sanitize_text
from almoner.llm.ppm import (
    MAX_ORDER,
    ContextTree,
    gram_mask,
    iter_grams,
    text_code_lengths,
)
from almoner.llm.tasks import list_array, map_texts, ship_library, text_slices
from almoner.sources.scratch import materialize

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModels:
    """N-gram counts of the training texts, materialized as a ``lang, order, gram, count`` table.

    Branch b of the i-th language in the sorted ``languages`` has branch ID ``256 i + b``. ``parts`` splits these IDs
    into ranges that are small enough to broadcast.
    """

    counts: DataFrame
    order: int
    languages: list[str]
    parts: list[range]

    def trees(self, part: range) -> dict[int, ContextTree]:
        """Build the context trees for the branches in ``part``, keyed by language index."""
        branch_ranges = {
            i: range(part.start - 256 * i, part.stop - 256 * i)
            for i in {branch_id // 256 for branch_id in part}
        }
        part_languages = [self.languages[i] for i in sorted(branch_ranges)]
        branch_id = (
            256
            * (
                min(branch_ranges)
                + F.array_position(F.lit(part_languages), F.col("lang"))
                - 1
            )
            + _branch()
        )
        is_needed = F.col("lang").isin(part_languages) & (
            (F.col("order") == 0) | branch_id.between(part.start, part.stop - 1)
        )
        table = self.counts.filter(is_needed).toArrow().sort_by("gram")

        def get_gram_counts(lang_idx: int, order: int) -> tuple[np.ndarray, np.ndarray]:
            rows = table.filter(
                (pc.field("lang") == self.languages[lang_idx])
                & (pc.field("order") == order)
            )
            return rows["gram"].to_numpy(), rows["count"].to_numpy()

        return {
            i: ContextTree(
                [get_gram_counts(i, order) for order in range(self.order + 1)],
                branch_ranges[i],
            )
            for i in branch_ranges
        }


def train_language_models(
    documents: DataFrame, order: int = 3, part_entries: int = 4_000_000
) -> LanguageModels:
    """Count the byte n-grams of ``text`` per ``lang``. Rows where either is null are skipped; duplicates are counted.

    N-grams are never pruned. Models with more than ``part_entries`` n-grams are split into parts that hold at most that
    many, or a single branch. This affects the number of scoring passes but not the code lengths. Empty input produces
    models with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}.")
    counts = materialize(_count_grams(documents, order))
    branch_sizes = sorted(counts.groupBy("lang", _branch()).count().collect())
    lang_to_idx = {
        language: i
        for i, language in enumerate(
            dict.fromkeys(language for language, *_ in branch_sizes)
        )
    }
    part_starts = [0] * bool(branch_sizes)
    part_size = 0
    for language, branch, size in branch_sizes:
        if part_size and part_size + size > part_entries:
            part_starts.append(256 * lang_to_idx[language] + branch)
            part_size = 0
        part_size += size
    return LanguageModels(
        counts,
        order,
        list(lang_to_idx),
        list(map(range, part_starts, [*part_starts[1:], 256 * len(lang_to_idx)])),
    )


def code_lengths(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row as a ``document`` struct, with the code length of its full text per language in ``bits``.

    Runs one pass per model part and materializes between passes, so tasks hold only one part in memory at a time.
    """
    spark = documents.sparkSession
    n_languages = len(models.languages)
    order = models.order
    scored = documents.select(
        F.struct("*").alias("document"),
        F.array_repeat(F.lit(0.0), n_languages).alias("bits"),
    )
    for part in models.parts:
        broadcast_trees = spark.sparkContext.broadcast(models.trees(part))

        def score_part(texts: pa.Array, trees=broadcast_trees) -> pa.Array:
            bits = np.zeros((len(texts), n_languages))
            bits[:, list(trees.value)] = text_code_lengths(
                texts, list(trees.value.values()), order
            )
            return list_array(bits.ravel(), [n_languages] * len(texts))

        part_bits = map_texts(
            spark, score_part, "array<double>", sanitize_text("document.text")
        )
        scored = scored.withColumn(
            "bits", F.zip_with("bits", part_bits, lambda acc, x: acc + x)
        )
        if part != models.parts[-1]:
            scored = materialize(scored)
            broadcast_trees.destroy()
    return scored


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` from 0 to 1, overwriting these columns if present.

    The score is the posterior probability of the language with the shortest code length, under a uniform prior. Only
    the text is used, without truncation. Null texts and texts without letters get ``und`` with score 0, as do all texts
    if the models have no languages. Ties are broken by language sort order. Requires no shuffle. Empty input returns
    an empty DataFrame.
    """
    min_bits = F.array_min("bits")
    best_language = F.get(
        F.lit(models.languages).cast("array<string>"),
        F.array_position("bits", min_bits).cast("int") - 1,
    )
    normalizer = let(
        min_bits,
        lambda minimum: F.aggregate(
            "bits", F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, minimum - bits)
        ),
    )
    is_classifiable = F.col("document.text").rlike(r"\p{L}") & F.lit(
        bool(models.languages)
    )
    prediction_cols = {
        "lang_pred": F.when(is_classifiable, best_language).otherwise(UNDETERMINED),
        "score": F.when(
            is_classifiable, F.try_divide(F.lit(1.0), normalizer)
        ).otherwise(0.0),
    }
    return unpack_struct(
        code_lengths(documents, models).withColumns(prediction_cols),
        "document",
        *prediction_cols,
    )


def _branch() -> Column:
    """Return the last byte of an n-gram's context."""
    return F.shiftright("gram", 8).bitwiseAND(0xFF)


def _count_grams(documents: DataFrame, order: int) -> DataFrame:
    """Return ``lang, order, gram, count``. Tasks count the highest-order n-grams, which roll up into lower orders."""
    ship_library(documents.sparkSession)

    def count_partition_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for row_slice in text_slices(texts, 1 << 23):
                    for grams, _ in iter_grams(texts[row_slice], order):
                        unique_grams, counts = np.unique(grams, return_counts=True)
                        columns = [
                            pa.repeat(language, len(unique_grams)),
                            unique_grams,
                            counts,
                        ]
                        yield pa.record_batch(columns, ["lang", "gram", "count"])

    labelled = documents.filter("lang IS NOT NULL AND text IS NOT NULL")
    labelled = labelled.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    total_count = F.sum("count").alias("count")
    max_order_counts = (
        labelled.mapInArrow(count_partition_grams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(total_count)
    )
    grams_by_order = F.array(
        *(F.col("gram").bitwiseAND(gram_mask(depth)) for depth in range(order + 1))
    )
    all_order_counts = max_order_counts.select(
        "lang", F.posexplode(grams_by_order).alias("order", "gram"), "count"
    )
    return all_order_counts.groupBy("lang", "order", "gram").agg(total_count)
