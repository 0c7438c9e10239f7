"""Small, hand-computed test cases for the most error-prone business rules."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from almoner.plans.campaigns import queries as campaigns
from almoner.plans.churches import queries as churches
from almoner.plans.donors import queries as donors
from almoner.plans.gifts import queries as gifts
from almoner.plans.quality import queries as quality
from tests.support import rows, write_tables


def make_closed_opportunities(*records: tuple) -> list[tuple]:
    """Build closed opportunity rows from ``(account, amount, date)`` tuples."""
    return [(row_no, *record, "100%") for row_no, record in enumerate(records)]


def test_profile_counts_zeros_per_year_but_not_overall(spark, tmp_path):
    opportunities = make_closed_opportunities(
        ("a", "100", "2023-11-01"), ("a", "0", "2024-02-01"), ("a", "50", None)
    )
    profile = donors.donor_profile(
        spark, write_tables(tmp_path, opportunities=opportunities)
    ).first()
    assert (
        profile.amount_total,
        profile.non_zero_counts,
        profile.first_month,
        profile.latest_month,
    ) == (150, 1, 2, 11)
    assert (profile.this_year_non_zero_counts, profile.this_year_amount_total) == (1, 0)


def test_account_without_parseable_amount_is_prospect(spark, tmp_path):
    prospect = donors.potential_donors(
        spark,
        write_tables(
            tmp_path, opportunities=make_closed_opportunities(("a", None, None))
        ),
    ).first()
    assert (prospect.amount_total, prospect.amount_mean, prospect.non_zero_counts) == (
        0,
        None,
        None,
    )


def test_tenure_is_relative_to_as_of_year(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        opportunities=make_closed_opportunities(
            ("new", "10", "2024-01-01"), ("next", "10", "2025-01-01")
        ),
    )
    assert rows(donors.donor_tenure(spark, data_dir)) == [
        ("new", 0, 0, None, None),
        ("next", -1, -1, -10, -1),
    ]
    assert rows(donors.donor_tenure(spark, data_dir, as_of_year=2026))[0] == (
        "new",
        2,
        2,
        5,
        0.5,
    )


def test_recent_years_window_spans_six_years(spark, tmp_path):
    opportunities = make_closed_opportunities(
        *(("a", "5", f"{year}-06-01") for year in (2018, 2019, 2024, 2024))
    )
    actual = gifts.donor_recent_years(
        spark, write_tables(tmp_path, opportunities=opportunities)
    ).first()
    assert (
        actual.times_donated_2024,
        actual.flag_donated_2020,
        actual.last_5_non0_years,
    ) == (2, 0, 2)


def test_persona_thresholds_include_undated_donors(spark, tmp_path):
    opportunities = make_closed_opportunities(
        ("a", "10", "2024-01-01"),
        ("b", "20", "2021-01-01"),
        ("c", "30", None),
        ("d", "40", None),
    )
    assert rows(
        donors.persona_thresholds(
            spark, write_tables(tmp_path, opportunities=opportunities)
        )
    ) == [(19.9, 30.1, 1.5)]


def test_low_tier_is_assigned_when_thresholds_are_equal(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        opportunities=make_closed_opportunities(
            ("a", "100", "2024-01-01"), ("b", "100", "2022-01-01")
        ),
    )
    assert rows(donors.assign_personas(spark, data_dir)) == [
        ("a", 100, 0, "Yara", "Light Blue"),
        ("b", 100, 2, "Beth", "Red"),
    ]


def test_7d_gift_windows_span_eight_dates(spark, tmp_path):
    contact_gifts = [(0, 10), (7, 20), (7, 30), (8, 40), (None, 50)]
    data_dir = write_tables(
        tmp_path,
        campaigns=[("c", "Appeal", 1)],
        contacts=[
            (
                f"p{n}",
                None,
                (
                    None
                    if day_offset is None
                    else date(2024, 1, 1) + timedelta(day_offset)
                ),
                Decimal(amount),
            )
            for n, (day_offset, amount) in enumerate(contact_gifts)
        ],
        email_events=[
            ("c", "Appeal", f"p{n}", "Opened") for n in range(len(contact_gifts))
        ],
    )
    assert [row[-1] for row in rows(campaigns.opened_count_7d(spark, data_dir))] == [
        1,
        3,
        3,
        3,
        0,
    ]
    assert [row[-1] for row in rows(campaigns.avg_gifts_7d(spark, data_dir))] == [
        10,
        20,
        20,
        30,
        None,
    ]
    assert rows(campaigns.campaign_avg_gifts_7d(spark, data_dir)) == [("c", 20)]
    assert rows(campaigns.campaign_gifts_7d(spark, data_dir)) == [("c", 220)]


def test_campaign_counters_are_summed_once_per_matched_event(spark, tmp_path):
    events = [("c", "Appeal")] * 3 + [("c", "Appeal (copy)")]
    data_dir = write_tables(
        tmp_path, campaigns=[("c", "Appeal", 100, None, 7)], email_events=events
    )
    assert rows(campaigns.campaign_performance(spark, data_dir)) == [
        ("c", "Appeal", 300, 0, 0, 7)
    ]
    assert rows(campaigns.campaign_gifts_7d(spark, data_dir)) == [("c", 0)]
    assert [row[:2] for row in rows(campaigns.campaign_summary(spark, data_dir))] == [
        ("highest", 1),
        ("lowest", 1),
    ]


@pytest.mark.parametrize(
    ("counters", "filled_bins", "first_edge"),
    [
        ((0, 10, 11, 100), [1, 1, 2, 10], -0.1),
        ((50, 50), [5, 5], 49.95),
        ((0, None), [5], -0.001),
    ],
)
def test_open_counter_bins(spark, tmp_path, counters, filled_bins, first_edge):
    data_dir = write_tables(
        tmp_path,
        campaigns=[(f"c{n}", "Appeal", opens) for n, opens in enumerate(counters)],
        contacts=[("p", None, None, Decimal(1))],
        email_events=[(f"c{n}", "Appeal", "p") for n in range(len(counters))],
    )
    actual = rows(campaigns.gifts_by_opens_bin(spark, data_dir))
    assert len(actual) == 10 * len(counters) and actual[0][2] == pytest.approx(
        first_edge
    )
    assert [
        bin_number for _, bin_number, _, _, amount in actual if amount
    ] == filled_bins


def test_gift_is_attributed_to_last_open_in_7d_window(spark, tmp_path):
    opens = [
        ("early", datetime(2024, 1, 1, 8)),
        ("z", datetime(2024, 1, 1, 23)),
        ("late", datetime(2024, 1, 1, 23)),
    ]
    data_dir = write_tables(
        tmp_path,
        opportunities=make_closed_opportunities(
            ("p", "1", "2023-12-31"),
            ("p", "2", "2024-01-01"),
            ("p", "4", "2024-01-08"),
            ("p", "8", "2024-01-09"),
        ),
        email_events=[
            (campaign, None, "p", "Opened", opened_at) for campaign, opened_at in opens
        ],
    )
    assert rows(campaigns.gift_attribution_7d(spark, data_dir)) == [
        ("late", 2, 1, 6),
        (None, 2, 1, 9),
    ]


def test_church_series_fill_gaps_and_old_gifts_only_extend_month_range(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        accounts=[
            ("a", " TEMPLE\t", "2020.0"),
            ("b", "Church Group", "2022"),
            ("c", "Church", "unknown"),
        ],
        opportunities=make_closed_opportunities(
            ("a", "5", "2021-02-01"),
            ("a", "7", "2022-04-01"),
            ("b", "9", "2025-04-01"),
            ("c", "99", "2024-09-01"),
        ),
    )
    assert rows(churches.donors_gained_per_year(spark, data_dir)) == [
        (2020, 1, 1, 0),
        (2021, 0, 0, 0),
        (2022, 1, 0, 1),
    ]
    assert rows(churches.closed_amount_by_month(spark, data_dir)) == [
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 16, 7, 9),
    ]


def test_gains_and_losses_track_one_donor_through_every_category(spark, tmp_path):
    amounts = {2019: "10", 2020: "30", 2021: "30", 2022: "5", 2024: "7"}
    opportunities = make_closed_opportunities(
        *(("a", amount, f"{year}-06-01") for year, amount in amounts.items())
    )
    assert rows(
        gifts.giving_gains_and_losses(
            spark, write_tables(tmp_path, opportunities=opportunities)
        )
    ) == [
        (2019, "new", 1, 10, 10),
        (2020, "upgraded", 1, 30, 20),
        (2021, "same", 1, 30, 0),
        (2022, "downgraded", 1, 5, -25),
        (2023, "lapsed", 1, 0, -5),
        (2024, "recovered", 1, 7, 7),
    ]


def test_monthly_giving_run_crosses_year_boundary_and_ends_at_gap(spark, tmp_path):
    months = [
        "2023-10",
        "2023-11",
        "2023-12",
        *(f"2024-{month:02d}" for month in (1, 2, 3, 3, 8, 9, 10, 11, 12)),
    ]
    opportunities = make_closed_opportunities(
        *(("a", "10", f"{month}-15") for month in months)
    )
    runs_df = gifts.monthly_giving_runs(
        spark, write_tables(tmp_path, opportunities=opportunities)
    )
    assert rows(runs_df) == [("a", date(2023, 10, 1), date(2024, 3, 1), 6, 70, False)]


def test_fatigue_counts_mailings_in_previous_30_days(spark, tmp_path):
    send_times = {
        "c1": datetime(2024, 1, 1),
        "c2": datetime(2024, 1, 31),
        "c3": datetime(2024, 2, 1),
    }
    events = [
        (campaign, None, "p", "Sent", sent_at)
        for campaign, sent_at in send_times.items()
    ]
    events += [
        ("c1", None, "p", "Opened", send_times["c1"]),
        ("c3", None, "p", "Unsubscribed", send_times["c3"]),
    ]
    fatigue_df = campaigns.mailing_fatigue(
        spark, write_tables(tmp_path, email_events=events)
    )
    assert rows(fatigue_df) == [(0, 1, 1.0, 0.0), (1, 2, 0.0, 0.5)]


def test_duplicate_gifts_are_detected_across_amount_and_date_formats(spark, tmp_path):
    opportunities = make_closed_opportunities(
        ("a", "25", "2024-03-09"),
        ("b", "25", "2024-03-09"),
        ("a", "Currency(25, 00)", "3/9/2024"),
    )
    duplicates_df = quality.double_entered_gifts(
        spark, write_tables(tmp_path, opportunities=opportunities)
    )
    assert rows(duplicates_df) == [("a", date(2024, 3, 9), 25, 0, 2, 2, 25)]


def test_lift_excludes_openers_without_matched_controls(spark, tmp_path):
    contact_ids = ["opens", "gives", "idle", "regular"]
    sent_at = datetime(2024, 3, 1)
    events = [("c", None, contact_id, "Sent", sent_at) for contact_id in contact_ids]
    events += [
        ("c", None, contact_id, "Opened", sent_at + timedelta(7))
        for contact_id in ("opens", "regular")
    ]
    gift_dates = {
        "opens": "2024-03-08",
        "gives": "2024-03-01",
        "idle": "2024-03-09",
        "regular": "2023-03-02",
    }
    opportunities = make_closed_opportunities(
        *((contact_id, "5", gift_date) for contact_id, gift_date in gift_dates.items())
    )
    data_dir = write_tables(
        tmp_path,
        email_events=events,
        opportunities=opportunities,
        accounts=list(zip(contact_ids)),
    )
    assert rows(campaigns.campaign_giving_lift(spark, data_dir)) == [
        ("c", 4, 1, 1, 0.5, 2.0)
    ]
