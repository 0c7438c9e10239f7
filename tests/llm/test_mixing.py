"""Tests for data mixing, checked against target marginals and reference raking on small tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from almoner.llm.mixing import (
    Marginal,
    MixConvergenceError,
    plan_mix,
    rake,
    sample_mix,
    smoothed_marginals,
    classify_topic,
)
from almoner.llm.queries import training_mix
from tests.llm.corpus import EDGE_CASE_ROWS, write_data_dir, documents, split_words
from tests.support import make_dataframe, rows, to_pandas

CELLS_SCHEMA = "cell array<string>, tokens long"


def test_expected_and_sampled_token_shares_match_all_marginals(spark):
    rng, records = random.Random(1), []
    for doc_id in range(12_000):
        source = rng.choices(["web", "books", "news"], [6, 2, 2])[0]
        lang = rng.choices(["en", "fr"], [4 if source == "web" else 1, 1])[0]
        records.append(
            (
                doc_id,
                rng.choice(["Copyright ", "", ""]) + "word " * rng.randint(5, 30),
                lang,
                source,
            )
        )
    targets = {
        "source": {"web": 0.4, "books": 0.35, "news": 0.25},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": {"legal": 0.2, "general": 0.8},
    }
    columns = {
        "source": F.col("source"),
        "lang": F.col("lang"),
        "topic": classify_topic(F.col("text")),
    }
    marginals = [
        Marginal(name, columns[name], shares) for name, shares in targets.items()
    ]
    plan = to_pandas(plan_mix(documents(spark, records), marginals, token_share=0.3))
    for name, shares in targets.items():
        for weights, tolerance in ((plan.probability, 0.002), (plan.sampled, 0.03)):
            actual_shares = (weights * plan.n_tokens).groupby(plan[name]).sum() / (
                0.3 * plan.n_tokens.sum()
            )
            assert dict(actual_shares) == pytest.approx(shares, abs=tolerance)


def test_probabilities_match_reference_raking(spark):
    tokens = np.array([[600.0, 100], [100, 200]])
    expected = tokens.copy()
    for axis in (1, 0) * 50:
        expected *= 100 / expected.sum(axis, keepdims=True)
    cells_df = make_dataframe(
        spark,
        CELLS_SCHEMA,
        [([str(i), str(j)], int(n)) for (i, j), n in np.ndenumerate(tokens)],
    )
    result_df = rake(
        cells_df, [Marginal(name, F.col(name), exponent=0) for name in "ab"], 0.2
    )
    assert [p for _, p in rows(result_df)] == pytest.approx(
        (expected / tokens).ravel(), abs=0.002
    )


def test_small_share_of_large_corpus_meets_targets_within_same_tolerance(spark):
    tokens = np.array([[600, 100], [100, 200]]) * 10**10
    cells_df = make_dataframe(
        spark,
        CELLS_SCHEMA,
        [([str(i), str(j)], int(n)) for (i, j), n in np.ndenumerate(tokens)],
    )
    result_df = rake(
        cells_df, [Marginal(name, F.col(name), exponent=0) for name in "ab"], 1e-4
    )
    shares = (
        np.reshape([p for _, p in rows(result_df)], (2, 2))
        * tokens
        / (1e-4 * tokens.sum())
    )
    assert [*shares.sum(axis=1), *shares.sum(axis=0)] == pytest.approx(
        [0.5] * 4, abs=0.002
    )


def test_scarce_value_is_fully_sampled_and_unlisted_value_is_excluded(
    spark, small_or_large
):
    cells_df = make_dataframe(
        spark,
        CELLS_SCHEMA,
        [(["big"], 890), (["scarce"], 10), (["unlisted"], 50), ([None], 50)],
    )
    result_df = rake(
        cells_df, [Marginal("source", F.col("source"), {"big": 1, "scarce": 1})], 0.5
    )
    expected = {"big": 250 / 890, "scarce": 1, "unlisted": 0, None: 0}
    assert {cell[0]: p for cell, p in result_df.collect()} == pytest.approx(expected)


def test_plan_covers_edge_case_rows_and_sampling_is_independent_of_partitioning(
    spark, small_or_large
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    plan = plan_mix(docs_df, smoothed_marginals(), carry=["doc_id", "text"]).collect()
    assert len(plan) == len(EDGE_CASE_ROWS)
    assert all(
        row.n_tokens == len(split_words(row.text)) + 1 and 0 < row.probability <= 1
        for row in plan
    )
    sample_df = sample_mix(docs_df.repartition(3), smoothed_marginals())
    assert sample_df.columns == docs_df.columns
    assert sorted(str(row[:2]) for row in sample_df.collect()) == sorted(
        str(row[:2]) for row in plan if row.sampled
    )


def test_smoothed_mix_with_topic_column_matches_document_level_raking(spark, tmp_path):
    rng = random.Random(3)
    doc_cells = [
        [rng.choice("aabbc"), rng.choice("xxy"), rng.choice("ppqqr")]
        for _ in range(600)
    ]
    records = [(n, "word " * (n % 30), *cell) for n, cell in enumerate(doc_cells)]
    docs_df = make_dataframe(
        spark,
        "doc_id long, text string, source string, lang string, topic string",
        records,
    )
    tokens = np.arange(600) % 30 + 1.0
    expected = np.full(600, 0.5)
    for column, exponent in list(zip(np.array(doc_cells).T, (0.5, 0.7, 0.9))) * 50:
        weights = {
            value: tokens[column == value].sum() ** exponent for value in set(column)
        }
        for value, weight in weights.items():
            target = 0.5 * tokens.sum() * weight / sum(weights.values())
            expected[column == value] *= (
                target / (tokens * expected)[column == value].sum()
            )
    actual = rows(
        training_mix(spark, write_data_dir(tmp_path, documents=docs_df)).select(
            "doc_id", "topic", "probability"
        )
    )
    assert [row[1] for row in actual] == [cell[2] for cell in doc_cells]
    assert [row[2] for row in actual] == pytest.approx(expected, abs=0.002)


def test_conflicting_targets_converge_to_last_marginal_or_raise(spark):
    cells_df = make_dataframe(
        spark, CELLS_SCHEMA, [(["web", "en"], 500), (["books", "fr"], 500)]
    )
    by_source = Marginal("source", F.col("source"), {"web": 9, "books": 1})
    by_language = Marginal("lang", F.col("lang"), {"en": 1, "fr": 3})
    assert [
        p for _, p in rows(rake(cells_df, [by_source, by_language], 0.2))
    ] == pytest.approx([0.3, 0.1])
    with pytest.raises(MixConvergenceError, match="after 1 sweeps"):
        rake(cells_df, [by_source, by_language], 0.2, max_sweeps=1)
