"""Sample a training mix that meets token targets by source, language and topic simultaneously, using only Spark SQL.

Documents are aggregated into cells, one per combination of values. Iterative proportional fitting (Deming and
Stephan, 1940) then scales the cells' sampling rates to each marginal in turn until all targets are met.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from almoner.llm.frames import (
    WORD_PATTERN,
    let,
    uniform_draw,
    unpack_struct,
    sanitize_text,
)
from almoner.llm.topics import LearnedTopics
from almoner.operators.joins import fits_broadcast, lookup_join
from almoner.sources.scratch import materialize

MAX_SWEEPS = 500

# Lowercase keywords for topics that can be targeted by name. The first matching topic takes precedence.
TOPIC_CUES = {
    "legal": ("license", "copyright", "all rights reserved", "terms of service"),
    "technical": (" = ", "://", "();"),
    "contact": ("@", "telephone", "contact us"),
}


class MixConvergenceError(RuntimeError):
    """Raised when the sampling rates do not converge within the sweep limit. No mix is sampled."""


@dataclass(frozen=True, eq=False)
class Marginal:
    """A dimension to stratify the corpus by, and the target share of the mix for each of its values.

    ``shares`` are relative weights; unlisted values get a weight of zero. If omitted, each value is weighted by its
    token count to the power ``exponent``: 1 preserves the corpus distribution, and 0 makes it uniform.
    ``LearnedTopics`` are fitted on the documents being mixed.
    """

    name: str
    value: Column | LearnedTopics
    shares: Mapping[str, float] | None = None
    exponent: float = 0.5

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.shares is None:
            return F.pow(tokens, self.exponent)
        share_map = F.create_map(
            *(
                F.lit(x)
                for name, share in self.shares.items()
                for x in (name, float(share))
            )
        )
        return F.coalesce(F.try_element_at(share_map, value), F.lit(0.0))


def classify_topic(
    text: Column, topic_keywords: Mapping[str, Sequence[str]] = TOPIC_CUES
) -> Column:
    """Return the first topic with a keyword anywhere in the text, or ``general`` if none matches."""

    def match_first_topic(lower_text: Column) -> Column:
        matches = (
            F.when(lower_text.contains(keyword), topic)
            for topic, keywords in topic_keywords.items()
            for keyword in keywords
        )
        return F.coalesce(*matches, F.lit("general"))

    return let(F.lower(text), match_first_topic)


def smoothed_marginals(columns: Collection[str] = ()) -> list[Marginal]:
    """Return marginals that upweight rare sources, languages and topics. Topics are learned if ``topic`` is absent."""
    return [
        Marginal("source", F.col("source")),
        Marginal("lang", F.col("lang"), exponent=0.7),
        Marginal(
            "topic",
            F.col("topic") if "topic" in columns else LearnedTopics(),
            exponent=0.9,
        ),
    ]


def plan_mix(
    documents: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float = 0.5,
    seed: int = 0,
    carry: Sequence[str] = ("doc_id",),
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Return each row's ``carry`` columns, its value for each marginal, ``n_tokens``, ``probability`` and ``sampled``.

    The expected sample size is ``token_share`` of all tokens. A document's token count is its word count plus one end
    marker, so a null or empty text has one token. Sampling is without replacement: a value with fewer tokens than its
    target is included in full, and the shortfall is not redistributed. Null is treated as a regular value. The random
    draw depends only on the seed, ID and text, so duplicate rows get the same result and task retries are
    deterministic. Texts are never truncated and other columns are ignored. Empty input returns an empty DataFrame.
    See ``rake`` for ``max_sweeps``.
    """
    passthrough = F.struct(*carry).alias("document")
    doc_stats = materialize(
        documents.select(
            passthrough,
            *_marginal_columns(marginals),
            _n_tokens(),
            _sampling_draw(seed),
        )
    )
    with_cells = materialize(_fit_cell_assigner(doc_stats, marginals)(doc_stats))
    plan = _apply_sampling_rates(
        with_cells,
        rake(
            _sum_tokens_by_cell(with_cells),
            marginals,
            token_share,
            max_sweeps=max_sweeps,
        ),
    )
    marginal_cols = {
        marginal.name: F.col("cell")[i] for i, marginal in enumerate(marginals)
    }
    return unpack_struct(
        plan.withColumns(marginal_cols),
        "document",
        *marginal_cols,
        "n_tokens",
        "probability",
        "sampled",
    )


def sample_mix(
    documents: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float = 0.5,
    seed: int = 0,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Return the rows that ``plan_mix`` samples, with all columns unchanged. Texts are read twice to avoid a copy."""
    doc_stats = materialize(
        documents.select(*_marginal_columns(marginals), _n_tokens())
    )
    assign_cells = _fit_cell_assigner(doc_stats, marginals)
    with_cells = assign_cells(
        documents.select(
            F.struct("*").alias("document"),
            *_marginal_columns(marginals),
            _sampling_draw(seed),
        )
    )
    plan = _apply_sampling_rates(
        with_cells,
        rake(
            _sum_tokens_by_cell(assign_cells(doc_stats)),
            marginals,
            token_share,
            max_sweeps=max_sweeps,
        ),
    )
    return unpack_struct(plan.filter("sampled"), "document")


def rake(
    cells: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float,
    tolerance: float = 2e-3,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Fit ``cell, probability`` from ``cell, tokens``, where a cell is an array with one value per marginal.

    The fit converges when no probability changes by more than ``tolerance`` times ``token_share`` in a sweep, so small
    and large mixes have the same relative precision. If targets conflict, the last marginal takes precedence. Raises
    ``MixConvergenceError`` if the rates have not converged after ``max_sweeps``.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1.")
    cells = materialize(cells.withColumn("rate", F.lit(float(token_share))))
    tokens_per_weight = _tokens_per_weight(cells, marginals)
    is_small = fits_broadcast(cells)
    for _ in range(max_sweeps):
        scaled = (cells.coalesce(1) if is_small else cells).withColumn(
            "before", _probability()
        )
        for i, marginal in enumerate(marginals):
            scaled = _scale_to_marginal(
                scaled,
                i,
                marginal,
                token_share * tokens_per_weight.get(i, 0.0),
                is_small,
            )
        observation = Observation()
        has_changed = F.abs(_probability() - F.col("before")) > tolerance * token_share
        scaled = scaled.observe(observation, F.count_if(has_changed).alias("cells"))
        cells = materialize(scaled.select("cell", "tokens", "rate"))
        if not tokens_per_weight or not observation.get["cells"]:
            break
    else:
        raise MixConvergenceError(
            f"The mix has not settled after {max_sweeps} sweeps. Do its targets contradict?"
        )
    return cells.select("cell", _probability().alias("probability"))


def _marginal_columns(marginals: Sequence[Marginal]) -> list[Column]:
    """Build a ``value_<index>`` column per marginal, holding the document's value or the features to learn it from."""
    values = (marginal.value for marginal in marginals)
    columns = (
        value.features() if isinstance(value, LearnedTopics) else value.cast("string")
        for value in values
    )
    return [column.alias(f"value_{i}") for i, column in enumerate(columns)]


def _fit_cell_assigner(
    doc_stats: DataFrame, marginals: Sequence[Marginal]
) -> Callable[[DataFrame], DataFrame]:
    """Fit any topic models on the materialized ``_marginal_columns``; return a transform mapping them to ``cell``."""
    values = {f"value_{i}": marginal.value for i, marginal in enumerate(marginals)}
    models = {
        name: value.fit(doc_stats, name)
        for name, value in values.items()
        if isinstance(value, LearnedTopics)
    }

    def assign_cells(df: DataFrame) -> DataFrame:
        for name, model in models.items():
            df = model.label(df, name)
        return df.withColumn("cell", F.array(*values)).drop(*values)

    return assign_cells


def _n_tokens() -> Column:
    return (
        (F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)) + 1)
        .cast("long")
        .alias("n_tokens")
    )


def _sampling_draw(seed: int) -> Column:
    return uniform_draw(F.lit(seed), "doc_id", "text").alias("draw")


def _sum_tokens_by_cell(doc_stats: DataFrame) -> DataFrame:
    return doc_stats.groupBy("cell").agg(F.sum("n_tokens").alias("tokens"))


def _apply_sampling_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Join ``cell, draw`` rows to their cell's sampling probability and add the ``sampled`` flag."""
    return lookup_join(df, rates, "cell").withColumn(
        "sampled", F.col("draw") < F.col("probability")
    )


def _probability() -> Column:
    return F.least("rate", F.lit(1.0))


def _tokens_per_weight(
    cells: DataFrame, marginals: Sequence[Marginal]
) -> dict[int, float]:
    """Map each marginal's index to the total token count divided by the sum of its values' weights."""
    grouped = cells.select(F.posexplode("cell").alias("at", "value"), "tokens").groupBy(
        "at", "value"
    )
    totals = grouped.agg(F.sum("tokens").alias("tokens"))
    weight = F.array(
        *(marginal.weight(F.col("value"), F.col("tokens")) for marginal in marginals)
    )[F.col("at")]
    return dict(
        totals.groupBy("at")
        .agg(F.zeroifnull(F.try_divide(F.sum("tokens"), F.sum(weight))))
        .collect()
    )


def _scale_to_marginal(
    cells: DataFrame,
    idx: int,
    marginal: Marginal,
    budget_per_weight: float,
    is_small: bool,
) -> DataFrame:
    """Scale rates to one marginal. Small tables use a window to avoid a shuffle; large ones aggregate and join."""

    def compute_scale_factor(sum_fn: Callable[[Column], Column]) -> Column:
        """Compute the rate multiplier. Fully sampled cells cannot scale up, so the remaining cells compensate."""
        tokens, rate = F.col("tokens"), F.col("rate")
        available = sum_fn(tokens)
        expected = sum_fn(tokens * _probability())
        target = F.least(
            budget_per_weight * marginal.weight(F.col("value")[0], available), available
        )
        growth = 1 + F.try_divide(
            target - expected, sum_fn(F.when(rate < 1, tokens * rate))
        )
        return F.coalesce(
            F.when(target > expected, growth).otherwise(F.try_divide(target, expected)),
            F.lit(1.0),
        )

    cells = cells.withColumn(
        "value", F.slice("cell", idx + 1, 1)
    )  # A one-element array makes the join key null-safe.
    if is_small:
        cells = cells.withColumn(
            "factor",
            compute_scale_factor(
                lambda col: F.sum(col).over(Window.partitionBy("value"))
            ),
        )
    else:
        cells = cells.join(
            cells.groupBy("value").agg(compute_scale_factor(F.sum).alias("factor")),
            "value",
        )
    return cells.withColumn("rate", F.expr("rate * factor")).drop("value", "factor")
