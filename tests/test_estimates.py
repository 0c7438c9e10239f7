"""Tests for sketches, sampling and iterative algorithms.

These have no SQL equivalent, so they are checked against error bounds or reference implementations.
"""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from almoner.plans.campaigns import queries as campaigns
from almoner.plans.campaigns.sql import EXACT_CAMPAIGN_REACH
from almoner.plans.churches.sql import CLOSED_GIFTS
from almoner.plans.donors import queries as donors
from almoner.plans.donors.personas import CUT_POINTS, flag_control_sample
from almoner.plans.donors.sql import DONOR_VALUES, VALUE_DONORS
from tests.direct import lloyd_kmeans, brute_force_removal_effects
from tests.support import rows, run_sql, to_pandas, write_tables


@pytest.fixture(params=["small_dir", "medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate: float, values: pd.Series, quantile: float) -> None:
    tolerance = 0.001 + 2 / values.count()
    assert (
        values.quantile(max(quantile - tolerance, 0))
        <= estimate
        <= values.quantile(min(quantile + tolerance, 1))
    )


def test_approx_personas_are_consistent_with_estimated_cut_points(spark, data_dir):
    exact = to_pandas(run_sql(VALUE_DONORS, data_dir))
    approx = to_pandas(donors.approx_personas(spark, data_dir))
    assert set(approx.account_id) == set(
        exact.dropna(subset="dormancy_years").account_id
    )
    for name, (metric, quantile) in CUT_POINTS.items():
        (cut_point,) = approx[name].unique()
        assert_near_quantile(cut_point, exact[metric], float(quantile))
    tier = np.select(
        [
            approx.amount_total <= approx.amount_q33,
            approx.amount_total >= approx.amount_q67,
        ],
        [0, 2],
        1,
    )
    dormant = (approx.dormancy_years >= approx.dormancy_median).astype(int)
    assert (
        approx.persona
        == np.array([["Yara", "Beth"], ["Ryan", "Peter"], ["Gary", "Laura"]])[
            tier, dormant
        ]
    ).all()


def test_approx_campaign_reach_is_within_tolerance(spark, data_dir):
    approx = rows(campaigns.approx_campaign_reach(spark, data_dir))
    exact = rows(run_sql(EXACT_CAMPAIGN_REACH, data_dir))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert [row[3] for row in approx] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=1
    )


def test_control_sample_is_ten_percent_of_each_persona_and_its_top_half(
    spark, medium_dir
):
    sample = to_pandas(donors.persona_control_sample(spark, medium_dir))
    donor_values = to_pandas(run_sql(DONOR_VALUES, medium_dir)).merge(
        sample, how="outer", validate="1:1"
    )
    for _, group in donor_values.groupby("persona"):
        for subset in (group, group[group.amount_total > group.amount_total.median()]):
            assert (
                abs(subset.in_control.sum() - len(subset) / 10)
                <= 1 + 1.5 * len(subset) ** 0.5
            )


def test_control_sample_is_stable_across_new_donors_and_persona_changes(spark):
    def sample_ids(n_donors: int, persona: str, **options) -> set[int]:
        personas = spark.range(n_donors).selectExpr(
            "string(id) AS account_id", f"'{persona}' AS persona"
        )
        return {
            int(row[0])
            for row in rows(
                flag_control_sample(personas.repartition(3), **options).where(
                    "in_control"
                )
            )
        }

    assert sample_ids(500, "Gary") == {
        donor_id for donor_id in sample_ids(900, "Beth") if donor_id < 500
    }
    assert sample_ids(500, "Gary") != sample_ids(500, "Gary", draw="spring appeal")


def test_kmeans_refinement(spark, data_dir):
    values = to_pandas(run_sql(DONOR_VALUES, data_dir)).sort_values("account_id")
    features = np.column_stack(
        [
            np.log1p(values.amount_total),
            np.log1p(values.non_zero_counts),
            values.dormancy_years,
        ]
    )
    labels, distances = lloyd_kmeans(
        features / features.std(axis=0), values.persona.to_numpy(), max_iterations=20
    )
    result = to_pandas(donors.persona_kmeans_refinement(spark, data_dir)).sort_values(
        "account_id"
    )
    assert list(result.persona) == list(values.persona)
    assert list(result.refined_persona) == list(labels)
    assert list(result.distance) == pytest.approx(distances, rel=1e-9)


def test_multi_touch_attribution(spark, data_dir):
    opens_sql = """
        SELECT contact_id, list(campaign_id ORDER BY first_at, campaign_id),
            list(first_at::DATE ORDER BY first_at, campaign_id)
        FROM (
            SELECT contact_id, campaign_id, min(activity_at) AS first_at FROM email_events
            WHERE activity = 'Opened' AND contact_id || campaign_id || activity_at IS NOT NULL GROUP BY ALL
        ) GROUP BY contact_id"""
    gifts_sql = f"SELECT account_id, list(close_date) FROM ({CLOSED_GIFTS}) WHERE amount > 0 GROUP BY ALL"
    gift_dates = dict(rows(run_sql(gifts_sql, data_dir)))
    paths = []
    for contact_id, campaign_ids, open_dates in rows(run_sql(opens_sql, data_dir)):
        conversion_date = min(
            (day for day in gift_dates.get(contact_id, ()) if day >= open_dates[0]),
            default=None,
        )
        paths.append(
            (
                [
                    campaign
                    for campaign, day in zip(campaign_ids, open_dates)
                    if not conversion_date or day <= conversion_date
                ],
                bool(conversion_date),
            )
        )

    result = to_pandas(campaigns.multi_touch_attribution(spark, data_dir)).set_index(
        "campaign_id"
    )
    assert dict(result.n_paths) == Counter(
        campaign for path, _ in paths for campaign in path
    )
    assert dict(result.removal_effect) == pytest.approx(
        brute_force_removal_effects(paths), abs=1e-10
    )


def test_removal_effect_is_null_without_conversions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        email_events=[("c1", None, "p1", "Opened", pd.Timestamp("2024-01-01"))],
    )
    assert rows(campaigns.multi_touch_attribution(spark, data_dir)) == [("c1", 1, None)]
