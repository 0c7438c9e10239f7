"""Tests for near-duplicate grouping, checked against an all-pairs comparison of the texts."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm import jaccard_links, sql
from almoner.llm.minhash import CirculantMinHash
from almoner.llm.near_duplicates import drop_near_duplicates, link_components
from almoner.llm.queries import near_duplicates
from almoner.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_dir,
    documents,
    replace_words,
    generate_text,
    run_duckdb_query,
)
from tests.support import assert_same, make_dataframe, rows


def make_edge_case_texts() -> list[str]:
    """Build duplicates, variants around the threshold, a transitive chain, a shared passage and an exact 85% match."""
    rng = random.Random(1)
    base = generate_text(1, 140)
    passage = generate_text(2, 120)
    boundary_words = generate_text(3, 104).split()
    return [
        *[base, base.upper(), base.replace(" ", "\n ")] * 20,
        *(
            replace_words(
                base, *rng.sample(range(140), rng.randint(1, 4)), mark=rng.choice("xy")
            )
            for _ in range(450)
        ),
        *(
            replace_words(generate_text(4, 200), *range(0, 10 * step, 5))
            for step in rng.sample(range(20), 20)
        ),
        *(
            f"{passage} {generate_text(100 + n, rng.randint(5, 60))}"
            for n in range(200)
        ),
        *(" ".join(boundary_words[:n]) for n in (104, 89, 76)),
        *["a b", "A  B", "b a", "É", "é", "a b c d e", "a b c d"],
    ]


def test_edge_case_texts_match_sql(spark, tmp_path, as_if_large, monkeypatch):
    monkeypatch.setattr("almoner.llm.frames._BROADCAST_ROWS", 0)
    data_dir = write_data_dir(
        tmp_path,
        documents=documents(
            spark, [*enumerate(make_edge_case_texts()), *EDGE_CASE_ROWS]
        ),
    )
    assert_same(
        near_duplicates(spark, data_dir),
        run_duckdb_query(sql.NEAR_DUPLICATES, data_dir, "documents"),
    )


def test_sample_table_matches_sql(spark, medium_dir):
    assert_same(
        near_duplicates(spark, medium_dir),
        run_duckdb_query(sql.NEAR_DUPLICATES, medium_dir, "documents"),
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 200)
    records = [
        (5, text),
        (3, replace_words(text, 7)),
        (None, text),
        (4, text),
        *EDGE_CASE_ROWS,
    ]
    expected_df = documents(spark, [records[1], *dict.fromkeys(EDGE_CASE_ROWS)])
    assert_same(drop_near_duplicates(documents(spark, records)), expected_df)


def test_large_cluster_and_shared_passage_skip_pairwise_comparison(spark, monkeypatch):
    cluster_rows = [(node, [1], 1, [*range(100), -node]) for node in range(1, 1001)]
    shared_passage_rows = [
        (node, [2], 1, [*range(200, 260), *range(100 * node, 100 * node + 40)])
        for node in range(2000, 3000)
    ]
    nodes_df = make_dataframe(
        spark,
        "node long, buckets array<long>, mates long, shingles array<long>",
        cluster_rows + shared_passage_rows,
    )
    assign_tile_pairs = jaccard_links._dealt_to_tile_pairs
    tiled_row_counts = []

    def spy_assign_tile_pairs(members_df, *args):
        tiled_row_counts.append(members_df.count())
        return assign_tile_pairs(members_df, *args)

    monkeypatch.setattr(jaccard_links, "_dealt_to_tile_pairs", spy_assign_tile_pairs)
    links_df = jaccard_links.verify_candidate_links(
        nodes_df.drop("shingles"), nodes_df.select("node", "shingles"), Fraction(4, 5)
    )
    assert (links_df.count(), tiled_row_counts) == (999, [0])


def test_components_are_merged_across_tasks(spark):
    nodes = random.Random(2).sample(range(60), 60)
    links = [
        (a, b) for chain in (nodes[:40], nodes[40:]) for a, b in zip(chain, chain[1:])
    ]
    component_ids = dict(
        rows(
            link_components(
                make_dataframe(spark, "a long, b long", links), links_per_task=30
            )
        )
    )
    assert [
        len({component_ids[node] for node in subset})
        for subset in (nodes[:40], nodes[40:], nodes)
    ] == [1, 1, 2]


@pytest.mark.parametrize("shared", [200, 600, 900])
def test_signature_match_rate_estimates_jaccard_similarity(shared):
    minhash, match_rates = CirculantMinHash(), []
    for shingles in np.random.default_rng(3).integers(
        0, 2**64, (40, 2000 - shared), np.uint64
    ):
        match_rates.append(
            np.mean(
                minhash.signature(shingles[:1000])
                == minhash.signature(shingles[-1000:])
            )
        )
    assert np.mean(match_rates) == pytest.approx(shared / (2000 - shared), abs=0.02)


def test_fingerprints_depend_on_every_word_byte_and_ignore_context():
    words = [
        f"{'a' * prefix_len}{char}{'a' * suffix_len}"
        for prefix_len in range(40)
        for suffix_len in range(9)
        for char in "b\x00"
    ]
    first, second = (
        Words.of(pa.array([" ".join(words), "\t\n".join(words)]))
        .fingerprints()
        .reshape(2, -1)
    )
    assert len(set(first)) == len(words) and (first == second).all()
