"""Tests for near-duplicate grouping of templated pages, checked against an all-pairs comparison in Python."""

import random
from fractions import Fraction

import numpy as np
import pytest

from almoner.llm import jaccard_links
from almoner.llm.near_duplicates import near_duplicate_groups
from tests.llm.corpus import replace_words, generate_text
from tests.support import make_dataframe, rows


def make_templated_pages(n_pages: int) -> list[str]:
    """Generate pages from a 140-word template, replacing two words in each with page-specific ones."""
    rng = random.Random(5)
    template = generate_text(1, 140)
    return [
        replace_words(template, *rng.sample(range(140), 2), mark=f"page{n}x")
        for n in range(n_pages)
    ]


def shingles_of(text: str) -> set[tuple]:
    words = text.split()
    return set(zip(*(words[offset:] for offset in range(5))))


def label_connected_components(n_nodes: int, links) -> list[int]:
    labels = np.arange(n_nodes)
    for a, b in links:
        if labels[a] != labels[b]:
            labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


def all_pairs_components(shingle_sets: list[set], threshold: Fraction) -> list[int]:
    inverted_index = {}
    for node, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index.setdefault(shingle, []).append(node)
    shared_postings = [nodes for nodes in inverted_index.values() if len(nodes) > 1]
    incidence = np.zeros((len(shingle_sets), len(shared_postings)), np.float32)
    sizes = np.array(list(map(len, shingle_sets)), np.int32)
    for column, nodes in enumerate(shared_postings):
        incidence[nodes, column] = 1
    overlaps = (incidence @ incidence.T).astype(np.int32)
    is_similar = (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )
    return label_connected_components(
        len(shingle_sets), np.argwhere(np.triu(is_similar, 1)).tolist()
    )


def test_tile_pair_row_count_scales_near_linearly_with_page_count(spark, monkeypatch):
    assign_tile_pairs = jaccard_links._dealt_to_tile_pairs
    tiled_row_counts = []

    def spy_assign_tile_pairs(*args):
        tiled_df = assign_tile_pairs(*args)
        tiled_row_counts[-1] += tiled_df.count()
        return tiled_df

    monkeypatch.setattr(jaccard_links, "_dealt_to_tile_pairs", spy_assign_tile_pairs)
    for pages in (make_templated_pages(2000), make_templated_pages(8000)):
        tiled_row_counts.append(0)
        groups_df = near_duplicate_groups(
            make_dataframe(spark, "doc_id long, text string", enumerate(pages)), 0.85
        )
        expected = all_pairs_components(list(map(shingles_of, pages)), Fraction(17, 20))
        assert rows(groups_df.select("doc_id", "component_id")) == list(
            enumerate(expected)
        )
    assert 0 < tiled_row_counts[1] <= 5 * tiled_row_counts[0]


def make_set_variants(
    rng: random.Random,
    n_sets: int,
    size: int,
    n_edits: range,
    n_places: int,
    n_words: int,
) -> list[set]:
    """Generate variants of one shingle set. Each edit removes five consecutive shingles, adds five, or does both.
    Small ``n_places`` or ``n_words`` values make the same edits recur across variants.
    """
    base, variants = rng.getrandbits(20) << 40, []
    for _ in range(n_sets):
        shingles = set(range(size))
        for pos in rng.sample(range(n_places), rng.choice(n_edits)):
            span, word, edit_selector = (
                range(3 * pos, 3 * pos + 5),
                rng.randint(1, n_words),
                rng.random(),
            )
            shingles -= set(span if edit_selector > 0.1 else ())
            shingles |= {word * size + i for i in span if edit_selector < 0.9}
        variants.append({base + shingle for shingle in shingles})
    return variants


@pytest.mark.parametrize(
    ("threshold", "tile_load"), [(Fraction(4, 5), 1500), (Fraction(17, 20), 4000)]
)
def test_large_buckets_with_varied_edits_match_all_pairs_components(
    spark, as_if_large, threshold, tile_load
):
    rng = random.Random(tile_load)
    buckets = [
        make_set_variants(rng, 500, 100, range(2, 4), n_places=30, n_words=10**6),
        make_set_variants(rng, 400, 100, range(3, 5), n_places=30, n_words=2),
        make_set_variants(rng, 200, 100, range(2, 6), n_places=7, n_words=10**6),
        make_set_variants(rng, 200, 100, range(0, 5), n_places=30, n_words=5),
        make_set_variants(rng, 60, 1000, range(12, 30), n_places=300, n_words=1),
        [
            variant
            for _ in range(3)
            for variant in make_set_variants(
                rng, 60, 80, range(1, 4), n_places=20, n_words=50
            )
        ],
    ]
    bucketed_sets = [
        (bucket, shingles)
        for bucket, variants in enumerate(buckets)
        for shingles in variants
    ]
    records = [
        (node, [bucket], 1, sorted(shingles))
        for node, (bucket, shingles) in enumerate(bucketed_sets)
    ]
    nodes_df = make_dataframe(
        spark,
        "node long, buckets array<long>, mates long, shingles array<long>",
        records,
    )
    shingles_df = nodes_df.select("node", "shingles")
    links_df = jaccard_links.verify_candidate_links(
        nodes_df.drop("shingles"), shingles_df, threshold, tile_load
    )
    expected = all_pairs_components(
        [shingles for _, shingles in bucketed_sets], threshold
    )
    assert 50 < len(set(expected)) < len(bucketed_sets) - 50
    assert label_connected_components(len(bucketed_sets), rows(links_df)) == expected
