"""Tests for the operators' physical plans: table scans, Python evaluation and shuffles."""

import re

import pytest

from almoner.llm import queries
from almoner.llm.language_id import identify_languages, train_language_models
from tests.support import recorded_work
from tests.test_plans import get_final_plan


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.training_mix])
def test_rules_and_mixing_scan_documents_once_and_stay_in_jvm(spark, small_dir, query):
    with recorded_work(spark) as recording:
        query(spark, small_dir).collect()
    assert recording.passes_over("documents.parquet") == 1
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(recording.plans)
    )


def test_scanning_and_scoring_use_one_python_operator_and_no_shuffle(spark, small_dir):
    docs_df = queries.read_documents(spark, small_dir)
    languages_df = identify_languages(docs_df, train_language_models(docs_df))
    for result_df in (
        queries.secret_spans(spark, small_dir),
        queries.url_verdicts(spark, small_dir),
        languages_df,
    ):
        operators = [node.partition(" ")[0] for node in get_final_plan(result_df)]
        assert operators.count("ArrowEvalPython") == 1 and "Exchange" not in operators


def test_url_verdicts_prune_html_column(spark, small_dir):
    assert not any(
        "html" in node
        for node in get_final_plan(queries.url_verdicts(spark, small_dir))
    )
