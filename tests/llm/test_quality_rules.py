"""Tests for document-level and host-level quality rules. The spam texts are synthetic."""

import random

import pytest

from almoner.llm import sql
from almoner.llm.quality_rules import (
    METRIC_COLUMNS,
    filter_documents,
    evaluate_hosts,
    evaluate_documents,
)
from almoner.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_dir,
    documents,
    generate_text,
    run_duckdb_query,
)
from tests.support import assert_same, make_dataframe, rows


def test_sample_table_matches_sql(spark, medium_dir):
    assert_same(
        quality_verdicts(spark, medium_dir),
        run_duckdb_query(sql.QUALITY_VERDICTS, medium_dir, "documents"),
    )


def test_repetitive_and_edge_case_texts_match_sql(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "ab\t", "ab\n", "#<😀\n", " \n"]
    records = [
        (n, "".join(rng.choices(fragments, k=n % 70)), "en", f"host{n % 7}")
        for n in range(300)
    ] + EDGE_CASE_ROWS
    data_dir = write_data_dir(
        tmp_path, documents=documents(spark, [*records, (-1, "again " * 50_000)])
    )
    assert_same(
        quality_verdicts(spark, data_dir),
        run_duckdb_query(sql.QUALITY_VERDICTS, data_dir, "documents"),
    )


def test_metrics_match_hand_computed_values(spark):
    text = "a b c d e\n\na b c d e\n \nf <é>"
    assert rows(
        evaluate_documents(documents(spark, [(1, text)])).select(*METRIC_COLUMNS)
    ) == [(12, 14, 2, 1, 10)]


def test_drops_valid_documents_from_spam_host_but_not_from_small_host(spark):
    host_counts = {
        "spam": (5, 45),
        "tiny": (1, 2),
        None: (1, 30),
        **{f"fine{n}": (38, 2) for n in range(10)},
    }
    valid_rows = [
        (n, generate_text(n, 30), "en", host)
        for host, (n_valid, _) in host_counts.items()
        for n in range(n_valid)
    ]
    spam_rows = [
        (n, "buy now " * 20, "en", host)
        for host, (_, n_spam) in host_counts.items()
        for n in range(n_spam)
    ]
    expected_df = documents(spark, [row for row in valid_rows if row[3] != "spam"])
    assert_same(filter_documents(documents(spark, valid_rows + spam_rows)), expected_df)


def test_host_failure_rates_match_hand_computed_prior(spark):
    """Failure rates of 0.2, 0.4 and 0.6 over ten documents each have mean 0.4 and variance 0.04. The variance is 1/6 of
    0.4 * 0.6, versus 1/10 from sampling noise alone. The correlation is 2/27, so the prior weight is 12.5 documents.
    """
    outcomes = [
        (host, n < failures)
        for host, failures in {"a": 2, "b": 4, "c": 6}.items()
        for n in range(10)
    ]
    actual = rows(
        evaluate_hosts(make_dataframe(spark, "host string, failed boolean", outcomes))
    )
    assert [rate for _, rate, _ in actual] == pytest.approx(
        [7 / 22.5, 9 / 22.5, 11 / 22.5]
    )
    assert not any(rejected for *_, rejected in actual)
