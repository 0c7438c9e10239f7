"""Tests for the generic operators, each checked against a reference computation."""

import itertools
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from almoner.operators.components import connected_components
from almoner.operators.distribution import (
    distribution_near_quantiles,
    cumulative_distribution,
    percentile_ranks,
    quantile_contributions,
)
from almoner.operators.joins import HotKeys, lookup_join
from almoner.operators.kmeans import refine_clusters, standardize
from almoner.operators.layout import repartition_if_unsplittable
from almoner.operators.markov import removal_effects
from almoner.operators.overlap import count_shared_members
from almoner.operators.periods import fill_period_gaps, trailing_sums
from almoner.operators.ranking import top_k
from almoner.operators.regression import fit_linear_regression, fit_logistic_regression
from almoner.session import session_settings
from tests.direct import brute_force_removal_effects
from tests.support import make_dataframe, recorded_work, rows


@pytest.fixture(scope="module")
def amounts() -> list[Decimal]:
    """Return amounts where a third are identical and the rest are tightly clustered, negative or widely spread."""
    rng = random.Random(3)
    cents = [2500] * 400 + [rng.randrange(10**6, 10**6 + 300) for _ in range(400)]
    cents += [
        rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 14)) for _ in range(400)
    ] + [0]
    return [Decimal(value) / 100 for value in cents]


def test_quantiles_interpolate_linearly(spark, amounts):
    quantiles = [Decimal(percent) / 100 for percent in range(101)]
    distribution_df = cumulative_distribution(
        make_dataframe(spark, "x decimal(28,2)", [(x,) for x in [*amounts, None]]),
        ["x"],
    )
    actual = rows(
        quantile_contributions(distribution_df, quantiles)
        .groupBy("quantile")
        .sum("part")
    )
    expected = np.quantile(np.array(amounts, float), np.array(quantiles, float))
    assert [float(value) for _, value in actual] == pytest.approx(expected)


def test_pruned_distribution_gives_same_quantiles_as_full_distribution(spark, amounts):
    df = make_dataframe(spark, "x decimal(28,2)", [(x,) for x in amounts])
    quantiles = [Decimal(n) / 100 for n in (0, 9, 93, 100)]
    full_df = cumulative_distribution(df, ["x"])
    pruned_df = distribution_near_quantiles(df, ["x"], quantiles)
    assert (
        set(rows(pruned_df)) < set(rows(full_df.select(pruned_df.columns)))
        and pruned_df.count() < full_df.count() / 20
    )
    contributions = [
        rows(
            quantile_contributions(distribution_df, quantiles).select(
                "quantile", "part"
            )
        )
        for distribution_df in (full_df, pruned_df)
    ]
    assert contributions[0] == contributions[1]


def test_quantile_on_data_point_is_exact(spark):
    distribution_df = cumulative_distribution(
        spark.range(101).selectExpr("id * 0.1 AS x"), ["x"]
    )
    assert rows(
        quantile_contributions(distribution_df, [Decimal("0.33")]).select("part")
    ) == [(Decimal("3.3"),)]


def test_percentile_ranks_average_ties(spark, amounts):
    ranks_df = percentile_ranks(
        cumulative_distribution(
            make_dataframe(spark, "x decimal(28,2)", [(x,) for x in amounts]), ["x"]
        )
    )
    expected = dict(zip(amounts, pd.Series(amounts, dtype=float).rank(pct=True)))
    assert dict(rows(ranks_df.drop("metric"))) == pytest.approx(expected)


@pytest.fixture
def skewed(spark):
    """Return facts skewed on key 0 and null (a third of the rows each), and a dimension with key 0 duplicated."""
    fact_df = spark.range(60_000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    return fact_df, spark.range(-1, 30_000).selectExpr(
        "greatest(id, 0) AS key", "id AS attribute"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(skewed, as_if_large, how):
    fact_df, dimension_df = skewed
    assert rows(lookup_join(fact_df, dimension_df, "key", how)) == rows(
        fact_df.join(dimension_df, "key", how)
    )


def test_salted_lookup_spreads_hot_keys_across_partitions(spark, skewed, as_if_large):
    joined_df = lookup_join(*skewed, "key").withColumn("task", F.spark_partition_id())
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts_df = (
            joined_df.where("key = 0 OR key IS NULL")
            .groupBy("key")
            .agg(F.count_distinct("task"))
        )
        assert [n_partitions > 1 for _, n_partitions in rows(partition_counts_df)] == [
            True,
            True,
        ]


def test_hot_key_detection_samples_once_for_multiple_join_keys(spark):
    fact_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS a", "id % 2 AS b", "id AS c"
    )
    hot_keys = HotKeys(fact_df, ["a"], ["b"], ["b", "c"])
    with recorded_work(spark) as metrics:
        hot_key_counts = [
            len(hot_keys.salted(key).hot_hashes) for key in (["a"], ["b"], ["b", "c"])
        ]
    assert hot_key_counts == [1, 2, 0] and len(metrics.plans) == 1


def test_repartitions_only_single_large_unsplittable_file(spark, tmp_path):
    def is_repartitioned(name: str, n_rows: int, n_files: int) -> bool:
        spark.range(n_rows, numPartitions=n_files).selectExpr(
            "xxhash64(id) AS key"
        ).write.parquet(f"{tmp_path}/{name}")
        df = spark.read.parquet(f"{tmp_path}/{name}")
        return repartition_if_unsplittable(df, "key") is not df

    assert (
        is_repartitioned("lone", 200_000, 1)
        and not is_repartitioned("parts", 200_000, 2)
        and not is_repartitioned("tiny", 10, 1)
    )


def test_top_k(spark):
    scores_df = make_dataframe(
        spark, "team string, score int", [("a", 1), ("a", 3), ("a", 2), (None, 5)]
    )
    assert rows(top_k(scores_df, 2, [F.desc("score")])) == [(1, None, 5), (2, "a", 3)]
    assert rows(top_k(scores_df, 2, [F.desc("score")], per=["team"])) == [
        ("a", 1, 3),
        ("a", 2, 2),
        (None, 1, 5),
    ]


def test_period_gaps_are_filled_with_zero(spark):
    series_df = make_dataframe(spark, "year int, n bigint", [(2020, 1), (2022, 2)])
    assert rows(fill_period_gaps(series_df, "year")) == [
        (2020, 1),
        (2021, 0),
        (2022, 2),
    ]
    assert rows(fill_period_gaps(series_df, "year", through=2023))[-2:] == [
        (2022, 2),
        (2023, 0),
    ]


def test_trailing_sums_use_inclusive_window_bounds(spark):
    daily_df = make_dataframe(
        spark,
        "day date, n bigint",
        [(date(2024, 1, 1), 1), (date(2024, 1, 3), 10), (None, 100)],
    )
    actual = [
        (day.day, *sums)
        for day, *sums in rows(trailing_sums(daily_df, "day", ["n"], 2))
    ]
    assert actual == [
        (1, 1, 1),
        (2, None, 1),
        (3, 10, 11),
        (4, None, 10),
        (5, None, 10),
    ]


def test_connected_components_of_chain_star_and_ring(spark, as_if_large):
    edges = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(300)]
    edges += [("star", f"star{n}") for n in range(2000)] + [
        (f"ring{n}", f"ring{(n + 1) % 9}") for n in range(9)
    ] * 2
    edges += [("loop", "loop"), ("half", None)]
    components = pd.DataFrame(
        rows(connected_components(make_dataframe(spark, "a string, b string", edges))),
        columns=["node", "of"],
    )
    assert sorted(components.groupby("of").size()) == [9, 301, 2001]
    assert (components["node"].str[:4] == components["of"].str[:4]).all()


@pytest.mark.parametrize("block_entries", [1, 10**6])
def test_shared_member_counts_match_set_intersections(spark, block_entries):
    rng = random.Random(5)
    groups = {
        name: {"everywhere", *(f"m{rng.randrange(80)}" for _ in range(20))}
        for name in ["", *"bAé😀～"]
    }
    groups["apart"] = {"hermit"}
    memberships = [
        (member, name) for name, members in groups.items() for member in members
    ] * 2
    df = make_dataframe(
        spark, "member string, name string", [*memberships, (None, "b"), ("m1", None)]
    )
    pairs = itertools.combinations_with_replacement(sorted(groups), 2)
    expected = [
        (a, b, len(groups[a] & groups[b])) for a, b in pairs if groups[a] & groups[b]
    ]
    assert rows(count_shared_members(df, "member", "name", block_entries)) == expected


@pytest.mark.parametrize("tile_size", [3, 100])
def test_removal_effects_match_brute_force(spark, tile_size):
    rng = random.Random(7)
    paths = [
        (rng.sample("abcdef", rng.randint(1, 4)), rng.random() < 0.4) for _ in range(60)
    ] + [(["z"], False)]
    counts, successes = Counter(), Counter()
    for states, succeeded in paths:
        counts.update(itertools.pairwise([*states, None]))
        successes[states[-1], None] += succeeded
    transitions_df = make_dataframe(
        spark,
        "source string, target string, n bigint, successes bigint",
        [(*edge, counts[edge], successes[edge]) for edge in counts],
    )
    actual = dict(rows(removal_effects(transitions_df, tile_size).drop("visits")))
    assert actual == pytest.approx(brute_force_removal_effects(paths))


def test_kmeans_keeps_empty_cluster_centroid_and_breaks_ties_by_name(spark):
    initial_assignments = [
        ("b", 0.0, 4.0),
        ("c", 10.0, 4.0),
        ("m", -1.0, 4.0),
        ("m", 11.0, 4.0),
        ("a", 0.0, 4.0),
    ]
    points_df = make_dataframe(
        spark, "name string, x double, flat double", initial_assignments
    )
    assert {
        value for (value,) in rows(standardize(points_df, ["x", "flat"]).select("flat"))
    } == {0.0}
    first_iteration_df = refine_clusters(
        points_df, "name", ["x", "flat"], max_iterations=1
    ).select("x", "nearest", "distance")
    assert sorted(rows(first_iteration_df)) == [
        (-1, "a", 1),
        (0, "a", 0),
        (0, "a", 0),
        (10, "c", 0),
        (11, "c", 1),
    ]
    converged_df = refine_clusters(
        points_df, "name", ["x", "flat"], max_iterations=20
    ).select("x", "nearest")
    assert dict(rows(converged_df)) == {-1: "a", 0: "b", 10: "c", 11: "c"}


def test_regressions_recover_known_weights(spark):
    train_df = spark.range(20_000).selectExpr(
        "id % 5 AS x", "rand(1) < 1 / (1 + exp(2 - id % 5)) AS hit"
    )
    test_df = spark.range(3, 4).toDF("x")
    assert test_df.select(
        fit_linear_regression(train_df, ["x", "1"], "2 * x + 1")
    ).first()[0] == pytest.approx(7, abs=0.01)
    assert test_df.select(fit_logistic_regression(train_df, ["x", "1"], "hit")).first()[
        0
    ] == pytest.approx(0.731, abs=0.02)


def test_regressions_handle_insufficient_training_data(spark):
    two_row_df = spark.range(2)
    empty_df = spark.range(0)
    predictions = [
        fit_logistic_regression(empty_df, ["id"], "true"),
        fit_logistic_regression(two_row_df, ["id"], "true"),
        fit_linear_regression(empty_df, ["id"], "id"),
        fit_linear_regression(two_row_df, ["id"], "4"),
    ]
    assert tuple(two_row_df.select(*predictions).first()) == (0.5, 0.75, 0.0, 4.0)
    low, high = (
        probability
        for _, probability in rows(
            two_row_df.select(
                "id", fit_logistic_regression(two_row_df, ["id", "id"], "id = 1")
            )
        )
    )
    assert 0 < low < 0.5 < high < 1
