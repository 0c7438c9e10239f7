"""Tests for the end-to-end pipeline and for every query on empty tables. The spam and password are synthetic."""

import pytest

import corpus_pipeline
from almoner.llm import queries
from almoner.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    write_data_dir,
    documents,
    replace_words,
    generate_text,
)
from tests.support import make_dataframe


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [(n, generate_text(n, 3000), "en", f"site{n % 3}") for n in range(30)]
    dirty_rows = [
        (50, "spam " * 100, "en", "site0"),
        (51, replace_words(clean_rows[4][1], 20, 500), "en", "site1"),
        (52, f"{generate_text(52, 50)} password: hunter2000", "en", "site2"),
    ]
    docs_df = documents(spark, clean_rows + dirty_rows + EDGE_CASE_ROWS)
    outputs = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, ""))
        outputs[name] = docs_df.collect()

    ids = {
        name: sorted(-1 if row.doc_id is None else row.doc_id for row in records)
        for name, records in outputs.items()
    }
    assert ids["quality_rules"] == [-1, *range(30), 51, 52, 1006, 1009, 1009, 1009]
    assert (
        ids["near_duplicates"]
        == ids["secret_scan"]
        == [-1, *range(30), 52, 1006, 1009, 1009]
    )
    (redacted_row,) = (row for row in outputs["secret_scan"] if row.doc_id == 52)
    assert redacted_row.text.endswith(
        "password: [SECRET]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert set() < set(outputs["mixing"]) < set(outputs["secret_scan"])
    assert set(ids["packing"]) == set(ids["mixing"])


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory) -> str:
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id bigint, quality int",
        "embeddings": "vec_id bigint, embedding array<float>",
        "pages": "page_id bigint, url string",
    }
    return write_data_dir(
        tmp_path_factory.mktemp("no_rows"),
        **{name: make_dataframe(spark, schemas[name], []) for name in schemas},
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_spans,
        queries.nearest_vectors,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.quality_scores,
        queries.quality_verdicts,
        queries.training_mix,
        queries.url_verdicts,
        queries.languages,
        queries.packed_pieces,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []
