"""Compare block-max search with brute-force scoring of every pair. All vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm import sql
from almoner.llm.block_search import Shard, ShardDirectory, build_index, search
from almoner.llm.queries import nearest_vectors
from tests.llm.corpus import write_data_dir, run_duckdb_query, with_conflicting_columns
from tests.support import assert_same, make_dataframe, recorded_work, rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    top_k = []
    for query_id in query_ids:
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )
        top_k += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return top_k


def test_sample_table_matches_sql(spark, small_dir):
    assert_same(
        nearest_vectors(spark, small_dir),
        run_duckdb_query(sql.NEAREST_VECTORS, small_dir, "embeddings"),
    )


def test_edge_case_vectors_match_sql(spark, tmp_path):
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (1, [float("nan")]),
        (2, [float("-inf"), 1.0]),
        (None, [1.0]),
    ]
    valid_rows = [
        (0, [0.5, -0.001]),
        (-50, [3e5, 1.0, 2.0]),
        (150, []),
        (3, [-0.5]),
        (3, [-0.5]),
    ]
    df = with_conflicting_columns(
        make_dataframe(
            spark, "vec_id bigint, embedding array<float>", invalid_rows + valid_rows
        )
    )
    data_dir = write_data_dir(tmp_path, embeddings=df)
    assert_same(
        nearest_vectors(spark, data_dir),
        run_duckdb_query(sql.NEAREST_VECTORS, data_dir, "embeddings"),
    )


@pytest.mark.parametrize("reorder", [False, True])
@pytest.mark.parametrize("scale", [1, 300_000_001])
def test_ties_and_large_scores_are_exact_across_shards_and_batches(
    spark, scale, reorder
):
    vectors = np.random.default_rng(1).integers(-2, 3, (600, 6)) * scale
    vectors[::3] = vectors[0]
    df = make_dataframe(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(df, block_size=8, shard_size=200, reorder=reorder)
    actual = search(index, df.filter("vec_id % 10 = 0"), 7, batch_size=25)
    assert rows(actual) == brute_force_top_k(vectors, range(0, 600, 10), 7)


def test_prunes_blocks_that_cannot_reach_top_k(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-100, 100, (100, 16)), 32, axis=0) + rng.integers(
        -5, 5, (3200, 16)
    )
    blocks = build_index(
        make_dataframe(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    ).toArrow()
    query_ids = range(0, 3200, 50)
    hits, n_scored = Shard.of(blocks, vectors[query_ids]).top_k(
        np.array(query_ids), vectors[query_ids], 5
    )
    assert rows(hits) == sorted(
        (query_id, *hit)
        for query_id, _, *hit in brute_force_top_k(vectors, query_ids, 5)
    )
    assert n_scored < 0.05 * len(blocks) * len(query_ids)


def test_reordering_enables_cluster_pruning_regardless_of_id_order(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-100, 100, (12, 32))[
        rng.integers(0, 12, 24_000)
    ] + rng.integers(-5, 5, (24_000, 32))
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "vector": vectors.tolist()})
    )
    query_ids = range(0, len(vectors), 1000)
    expected = sorted(
        (query_id, *hit)
        for query_id, _, *hit in brute_force_top_k(vectors, query_ids, 5)
    )

    def measure_scored_fraction(reorder: bool) -> float:
        blocks = build_index(df, reorder=reorder).toArrow()
        hits, n_scored = Shard.of(blocks, vectors[query_ids]).top_k(
            np.array(query_ids), vectors[query_ids], 5
        )
        assert rows(hits) == expected
        return n_scored / (len(blocks) * len(query_ids))

    assert (
        measure_scored_fraction(reorder=True) < 0.25
        and measure_scored_fraction(reorder=False) > 0.9
    )


@pytest.mark.parametrize(
    ("directory_terms", "most_visits"), [(1 << 21, 0.1), (200, 0.6)]
)
def test_search_prunes_shards_without_replicating_index(
    spark, monkeypatch, directory_terms, most_visits
):
    monkeypatch.setattr("almoner.llm.block_search._DIRECTORY_TERMS", directory_terms)
    vectors = np.repeat(
        100 * np.eye(20, dtype=int), 100, axis=0
    ) + np.random.default_rng(4).integers(-3, 4, (2000, 20))
    df = make_dataframe(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(df, block_size=8, shard_size=50)
    queries_df = df.filter("vec_id % 10 = 0")
    with recorded_work(spark) as execution:
        actual = rows(search(index, queries_df, 5, batch_size=7))
    assert actual == brute_force_top_k(vectors, range(0, 2000, 10), 5)
    block_plans = [plan for plan in execution.plans if "forward" in plan]
    assert len(block_plans) == 2 and not any("Generate" in plan for plan in block_plans)

    score_thresholds = [score for _, rank, _, score in actual if rank == 5]
    query_batch = pa.record_batch(
        {"vector": vectors[::10].tolist(), "floor": score_thresholds}
    )
    assert (
        sum(map(len, ShardDirectory.of(index).visits(query_batch, is_first=False)))
        < most_visits * 200 * 40
    )


def test_empty_input_returns_no_rows_and_score_overflow_raises(spark):
    empty_df = make_dataframe(spark, VECTORS_SCHEMA, [])
    overflow_df = make_dataframe(spark, VECTORS_SCHEMA, [(0, [2**40]), (1, [2**40])])
    assert (
        rows(search(build_index(empty_df), overflow_df, 5))
        == rows(search(build_index(overflow_df), empty_df, 5))
        == []
    )
    with pytest.raises(Exception, match="may not fit 64 bits"):
        search(build_index(overflow_df), overflow_df, 5).collect()
