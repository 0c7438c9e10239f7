"""Compare term counts with a regex tokenizer, and the source audit with SQL over every source-term combination."""

import random
import re
import string
from collections import Counter

import pytest

from almoner.llm import queries
from almoner.llm.divergence import audit_sources, share
from almoner.llm.sql import SOURCE_DIVERGENCE
from almoner.llm.term_counts import count_terms
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_dir,
    documents,
    generate_text,
    run_duckdb_query,
)
from tests.support import assert_same, make_dataframe, rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_term_counts_are_exact_for_all_term_lengths(spark):
    rng = random.Random(0)
    # Synthetic terms that differ only in their last byte, with lengths on both sides of each bucket boundary.
    lengths = (0, 3, 4, 6, 7, 8, 14, 15, 16, 31, 32, 64, 300)
    terms = [stem * n + suffix for stem in "aé" for n in lengths for suffix in "abÉZ"]
    texts = [
        "".join(rng.choice(terms) + rng.choice(" 1\x00@[`{\x7f") for _ in range(60))
        for _ in range(80)
    ]
    docs = [
        (i, text, rng.choice(["en", "", None]), rng.choice("xy"))
        for i, text in enumerate(texts)
    ]
    docs += [*EDGE_CASE_ROWS, (2000, "Ab " * 1_500_000 + "東" * 400_000, "en", "long")]
    term_freqs, doc_freqs = Counter(), Counter()
    for _, text, lang, source, *_ in docs:
        tokens = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )
        term_freqs.update(
            {(lang or "", source or "", term): n for term, n in Counter(tokens).items()}
        )
        doc_freqs.update((lang or "", source or "", term) for term in set(tokens))
    assert rows(count_terms(documents(spark, docs))) == sorted(
        (*key, n, doc_freqs[key]) for key, n in term_freqs.items()
    )


def test_audit_matches_worked_example(spark):
    docs = [
        (1, "x x x y rare", "en", "a"),
        (2, "X y", "en", "b"),
        (3, "x, y! y? y", "en", "b"),
        (4, "42", "en", "c"),
    ]
    shares = {
        "a": (666666667, 333333334),
        "b": (375000001, 625000001),
        "c": (500000001, 500000001),
    }
    divergences = {
        (a, b): sum((p - q) ** 2 // q for p, q in zip(shares[a], shares[b]))
        for a in shares
        for b in shares
    }
    rankings = {"a": "bc", "b": "ac", "c": "ab"}
    expected_pairs = [
        ("en", a, "pair", b, divergences[a, b], rank)
        for a in rankings
        for rank, b in enumerate(rankings[a], start=1)
    ]
    expected_terms = [
        ("en", "a", "term", "x", 166666666**2 // 500000001, 1),
        ("en", "b", "term", "y", 31249999, 1),
    ]
    assert rows(audit_sources(documents(spark, docs))) == sorted(
        expected_pairs + expected_terms
    )


def test_edge_case_rows_match_sql_across_shards_without_broadcast(
    spark, tmp_path, as_if_large
):
    docs = [
        (i, generate_text(i, 150), "en", "hot" if i % 3 else f"site {i % 7}")
        for i in range(60)
    ]
    docs += [
        (100, "lonely words", "xx", "a"),
        (101, None, "xx", "b"),
        *[(102, "é z 😀 \uffff", None, "é")] * 3,
    ]
    docs = documents(spark, [*docs, *EDGE_CASE_ROWS]).withColumnsRenamed(
        {"row": "term", "cell": "count", "draw": "p"}
    )
    expected = run_duckdb_query(
        SOURCE_DIVERGENCE, write_data_dir(tmp_path, documents=docs), "documents"
    )
    assert_same(audit_sources(docs.repartition(3), shard_rows=700), expected)


def test_sample_documents_match_sql_including_shards_spanning_arrow_batches(
    spark, medium_dir
):
    expected = run_duckdb_query(SOURCE_DIVERGENCE, medium_dir, "documents")
    assert_same(queries.source_divergence(spark, medium_dir), expected)
    assert_same(
        audit_sources(queries.read_documents(spark, medium_dir), shard_rows=1_000_000),
        expected,
    )


@pytest.mark.parametrize("count", [0, 9_223_372_034, 9_223_372_036, 4 * 10**12])
def test_shares_stay_exact_for_counts_in_the_trillions(spark, count):
    totals = make_dataframe(
        spark,
        "count long, total long, vocabulary long",
        [(count, 2 * 10**13 + 1, 10**9)],
    )
    assert rows(totals.select(share("count", "total"))) == [
        (1 + 10**9 * (count + 1) // (2 * 10**13 + 1 + 10**9),)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(audit_sources(documents(spark, []))) == []
