"""Tests for the physical plan properties that keep queries fast on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from almoner.catalog import QUERIES
from tests.support import recorded_work


def get_final_plan(df: DataFrame) -> list[str]:
    """Run the query and return its executed plan, one operator per line, excluding AQE's initial plans."""
    df.collect()
    operators, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if operator == "== Initial Plan ==" else None
            operators.append(re.sub(r"^\*\(\d+\) ", "", operator))
    return operators


def find_column_scans(column: str, plan: list[str]) -> list[str]:
    return [
        operator
        for operator in plan
        if re.match(rf"FileScan parquet \[[^\]]*\b{column}#", operator)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "approx_personas",
        "campaign_audience_overlap",
        "campaign_persona_funnel",
        "church_giving_trailing_7d",
        "church_persona_cube",
        "donor_retention_cohorts",
        "extract_quality_report",
        "gift_attribution_7d",
        "gifts_by_activity",
        "label_church_series",
        "opens_by_persona",
        "persona_migration",
        "win_back_list",
    ],
)
def test_large_tables_are_scanned_once_and_never_cross_joined(spark, small_dir, name):
    plan = get_final_plan(QUERIES[name](spark, small_dir))
    assert (
        max(
            len(find_column_scans("close_date", plan)),
            len(find_column_scans("activity", plan)),
        )
        == 1
    )
    assert not any(
        operator.startswith(
            ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        )
        for operator in plan
    )


def test_donor_profile_uses_one_pruned_scan_and_one_shuffle(spark, small_dir):
    plan = get_final_plan(QUERIES["donor_profile"](spark, small_dir))
    (scan,) = find_column_scans("amount", plan)
    assert (
        "probability" not in scan and "PushedFilters: [IsNotNull(account_id)]" in scan
    )
    assert sum(operator.startswith("Exchange") for operator in plan) == 1


def test_exact_thresholds_avoid_global_window_and_percentile_aggregate(
    spark, small_dir
):
    plan = get_final_plan(QUERIES["persona_thresholds"](spark, small_dir))
    windows = [
        operator
        for operator in plan
        if operator.startswith("Window") and "value#" in operator
    ]
    assert windows and all(
        re.search(r"\[metric#\d+, bucket#\d+\]", operator) for operator in windows
    )
    assert not any("percentile" in operator for operator in plan)


def test_activity_filter_is_pushed_down(spark, small_dir):
    (scan,) = find_column_scans(
        "activity", get_final_plan(QUERIES["top_opened_campaigns"](spark, small_dir))
    )
    assert "EqualTo(activity,Opened)" in scan and "contact_id" not in scan


def test_ranking_range_and_bins_share_one_events_scan(spark, small_dir):
    with recorded_work(spark) as metrics:
        plan = get_final_plan(QUERIES["gifts_by_opens_bin"](spark, small_dir))
    assert (
        len(metrics.plans) == 1
        and sum("campaign_id" in scan for scan in find_column_scans("contact_id", plan))
        == 1
    )


def test_top_campaigns_filter_is_pushed_down(spark, small_dir):
    (scan,) = find_column_scans(
        "activity", get_final_plan(QUERIES["campaign_avg_gifts_7d"](spark, small_dir))
    )
    assert "PushedFilters: [In(campaign_id" in scan


@pytest.mark.parametrize(
    "name",
    ["enrich_email_events", "closed_gifts", "gender_engagement", "opened_count_7d"],
)
def test_unbounded_tables_are_not_broadcast_above_threshold(
    spark, small_dir, as_if_large, name
):
    assert not any(
        operator.startswith("Broadcast")
        for operator in get_final_plan(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    ("name", "table", "passes", "jobs"),
    [
        ("closed_amount_by_year", "opportunities", 1, 8),
        ("closed_amount_by_month", "opportunities", 1, 8),
        ("opened_count_7d", "email_events", 2, 20),
        ("avg_gifts_7d", "email_events", 3, 26),
        ("gifts_by_opens_bin", "email_events", 2, 12),
    ],
)
def test_scan_and_job_counts_without_broadcasts(
    spark, small_dir, as_if_large, name, table, passes, jobs
):
    """Events are sampled once for all their joins, and then joined once."""
    with recorded_work(spark) as metrics:
        QUERIES[name](spark, small_dir).collect()
    assert (
        metrics.passes_over(f"{table}.parquet") == passes
        and metrics.passes_over("contacts.parquet") <= 1
    )
    assert metrics.jobs <= jobs
