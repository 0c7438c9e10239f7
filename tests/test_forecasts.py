"""Tests that the models outperform simple baselines on a holdout period, without data leakage."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from almoner.operators import layout
from almoner.plans.churches.queries import closed_gifts
from almoner.plans.churches.sql import CLOSED_GIFTS
from almoner.plans.forecasts import queries
from almoner.plans.forecasts.lifetime_value import lifetime_value
from almoner.plans.forecasts.monthly import monthly_forecast
from almoner.plans.forecasts.next_year import lapse_probabilities, predicted_giving
from almoner.plans.forecasts.opens import open_probabilities
from almoner.plans.gifts.ledger import parse_ledger, read_ledger
from almoner.plans.gifts.sql import GIFTS
from almoner.sources.tables import read_tables
from tests.direct import roc_auc
from tests.support import assert_same, make_dataframe, rows, run_sql, to_pandas

PAST_DONORS_SQL = f"""
SELECT account_id, count(*) FILTER (year = 2023) AS gifts_2023,
    coalesce(sum(amount) FILTER (year = 2023), 0) AS amount_2023,
    coalesce(sum(amount) FILTER (year = 2024), 0) AS amount_2024
FROM ({GIFTS}) GROUP BY account_id HAVING min(year) <= 2023"""

MAILINGS_SQL = """
SELECT campaign_id, contact_id, min(activity_at) FILTER (activity = 'Sent') >= '2024-07-01' AS is_later,
    bool_or(activity = 'Opened') AS ever, bool_or(activity = 'Opened' AND activity_at < '2024-07-01') AS early
FROM email_events WHERE campaign_id || contact_id || activity_at IS NOT NULL
GROUP BY campaign_id, contact_id HAVING is_later IS NOT NULL"""


def test_lapse_model_beats_gift_count_baseline(spark, medium_dir):
    donors = to_pandas(run_sql(PAST_DONORS_SQL, medium_dir)).query("gifts_2023 > 0")
    result = to_pandas(queries.donor_lapse_model(spark, medium_dir)).merge(
        donors, how="outer", validate="1:1"
    )
    assert (
        len(result) == len(donors)
        and (result.lapsed == (result.amount_2024 == 0)).all()
    )
    assert roc_auc(result.lapsed, result.lapse_probability) > roc_auc(
        result.lapsed, -result.gifts_2023
    )
    assert result.lapse_probability.mean() == pytest.approx(
        result.lapsed.mean(), abs=0.05
    )


def test_giving_model_beats_prior_year_and_constant_baselines(spark, medium_dir):
    donors = to_pandas(run_sql(PAST_DONORS_SQL, medium_dir))
    result = to_pandas(queries.next_year_giving_model(spark, medium_dir)).merge(
        donors, how="outer", validate="1:1"
    )
    assert (result.prev_amount == result.amount_2023).all() and (
        result.actual_amount == result.amount_2024
    ).all()
    actual, predicted, previous = (
        np.log1p(result[f"{name}_amount"]) for name in ("actual", "predicted", "prev")
    )
    assert ((predicted - actual) ** 2).mean() < 0.8 * min(
        ((previous - actual) ** 2).mean(), actual.var()
    )


def test_open_model_beats_contact_open_rate_baseline(spark, medium_dir):
    mailings = to_pandas(run_sql(MAILINGS_SQL, medium_dir))
    train = mailings[~mailings.is_later]
    holdout = mailings[mailings.is_later]
    result = to_pandas(queries.email_open_model(spark, medium_dir)).merge(
        holdout, how="outer", validate="1:1"
    )
    assert len(result) == len(holdout) and (result.opened == result.ever).all()
    contact_open_rate = result.contact_id.map(
        train.groupby("contact_id").early.mean()
    ).fillna(train.early.mean())
    assert roc_auc(result.opened, result.open_probability) > roc_auc(
        result.opened, contact_open_rate
    )


def test_monthly_forecast_beats_prior_year_mean_baseline(spark, medium_dir):
    gifts = to_pandas(run_sql(CLOSED_GIFTS, medium_dir))
    result = to_pandas(queries.monthly_giving_forecast(spark, medium_dir)).sort_values(
        "month"
    )
    for segment, months in result.groupby("segment"):
        segment_gifts = gifts[gifts.is_church == (segment == "church")]
        assert list(months.actual) == pytest.approx(
            list(
                segment_gifts[segment_gifts.year == 2024].groupby("month").amount.sum()
            )
        )
        baseline = segment_gifts[segment_gifts.year == 2023].amount.sum() / 12
        assert (months.forecast - months.actual).abs().sum() < (
            baseline - months.actual
        ).abs().sum()


def test_monthly_forecast_extrapolates_trend_and_is_zero_without_history(spark):
    gifts = [
        (2021 + n, 12, Decimal(amount), False)
        for n, amount in enumerate((100, 110, 121))
    ]
    gifts.append((2024, 1, Decimal(5), True))
    df = make_dataframe(
        spark, "year int, month int, amount decimal(18,2), is_church boolean", gifts
    )
    nonzero_rows = [row for row in rows(monthly_forecast(df, 2024)) if any(row[2:])]
    assert nonzero_rows == [
        ("church", 1, 5, 0.0),
        ("not_church", 12, 0, pytest.approx(133.1)),
    ]


def test_lifetime_value_predicts_five_year_holdout(spark, medium_dir):
    (accounts,) = read_tables(spark, medium_dir, "accounts")
    estimates = lifetime_value(
        read_ledger(spark, medium_dir), accounts, 2019, horizon_years=5, discount_rate=0
    )
    actuals_sql = f"""
        SELECT account_id, sum(amount) AS given, count(DISTINCT year) AS years FROM ({GIFTS})
        WHERE closed AND year BETWEEN 2020 AND 2024 GROUP BY ALL"""
    result = (
        to_pandas(estimates)
        .merge(to_pandas(run_sql(actuals_sql, medium_dir)), how="left")
        .fillna(0)
    )
    assert result.expected_giving_years.sum() == pytest.approx(
        result.years.sum(), rel=0.1
    )
    assert result.lifetime_value.sum() == pytest.approx(result.given.sum(), rel=0.25)
    rank_correlation = (
        result[["lifetime_value", "amount_to_date", "given"]].rank().corr()["given"]
    )
    assert rank_correlation["lifetime_value"] > rank_correlation["amount_to_date"] + 0.2


def test_lifetime_value_for_consistent_annual_donor(spark):
    gifts = [
        (year, "steady", "100", f"{year}-05-01", "100") for year in range(2010, 2025)
    ]
    ledger = parse_ledger(make_dataframe(spark, "opportunities", gifts))
    accounts = make_dataframe(spark, "accounts", [])
    result = lifetime_value(
        ledger, accounts, 2024, horizon_years=2, discount_rate=0.25
    ).first()
    assert (result.segment, result.next_year_probability) == ("not_church", 1)
    assert result.lifetime_value == pytest.approx(80 + 64)


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (lapse_probabilities, "lapse_probability"),
        (predicted_giving, "predicted_amount"),
    ],
)
def test_holdout_gifts_do_not_leak_into_predictions(
    spark, awkward_dir, model, prediction
):
    ledger = read_ledger(spark, awkward_dir)
    with_holdout = model(ledger, 2024).select("account_id", prediction)
    without_holdout = model(ledger.where("year < 2024"), 2024).select(
        "account_id", prediction
    )
    assert rows(with_holdout) == rows(without_holdout)
    assert all(0 <= value < float("inf") for _, value in rows(without_holdout))


def test_monthly_forecast_uses_history_of_long_inactive_segment(spark):
    gifts = [(year, 12, Decimal(100), True) for year in range(2010, 2019)]
    df = make_dataframe(
        spark, "year int, month int, amount decimal(18,2), is_church boolean", gifts
    )
    assert rows(monthly_forecast(df, 2024).where("forecast > 0")) == [
        ("church", 12, 0, pytest.approx(100))
    ]


def test_earliest_year_affects_monthly_forecast(spark):
    def forecast_total(first_amount: int) -> float:
        gifts = [
            (year, 1, Decimal(100 if year > 2012 else first_amount), True)
            for year in range(2012, 2024)
        ]
        df = make_dataframe(
            spark, "year int, month int, amount decimal(18,2), is_church boolean", gifts
        )
        return monthly_forecast(df, 2024).agg(F.sum("forecast")).first()[0]

    assert forecast_total(10) > forecast_total(100) + 1


def test_old_gifts_from_other_donors_affect_predictions(spark):
    def predict(other_years: tuple[int, ...]) -> list[float]:
        history = [("own", 50, year) for year in (2019, 2020, 2022)] + [
            ("other", 900, year) for year in other_years
        ]
        gifts = [
            (year, account, str(amount), f"{year}-05-01", "100")
            for account, amount, year in history
        ]
        ledger = parse_ledger(make_dataframe(spark, "opportunities", gifts))
        accounts = make_dataframe(spark, "accounts", [])
        results = predicted_giving(ledger, 2024), lifetime_value(ledger, accounts, 2022)
        return [result.where("account_id = 'own'").first()[-1] for result in results]

    # As of any recent year-end, both histories have the same gift count, amounts, and first and last gift dates.
    for left, right in zip(
        predict((1950, 1951, 1953, 1954, 1960)), predict((1950, 1957, 1958, 1959, 1960))
    ):
        assert left != pytest.approx(right)


def test_very_old_giving_years_are_counted_as_distinct(spark):
    gifts = [
        (year, "old", "100", f"{year}-05-01", "100") for year in (1900, 1901, 2024)
    ]
    ledger = parse_ledger(make_dataframe(spark, "opportunities", gifts))
    accounts = make_dataframe(spark, "accounts", [])
    assert lifetime_value(ledger, accounts, 2024).first().amount_per_giving_year == 100


def test_holdout_gifts_do_not_leak_into_monthly_forecast(spark, awkward_dir):
    gifts = closed_gifts(spark, awkward_dir)
    assert_same(
        *(
            monthly_forecast(df, 2024).drop("actual")
            for df in (gifts, gifts.where("year < 2024"))
        )
    )


def test_holdout_opens_and_campaign_counters_do_not_leak_into_open_probabilities(
    spark, awkward_dir
):
    events, campaigns = read_tables(spark, awkward_dir, "email_events", "campaigns")
    cutoff = date(2024, 7, 1)
    filtered_events = events.where(
        "activity = 'Sent' OR to_date(activity_at) < '2024-07-01'"
    )
    expected = open_probabilities(
        filtered_events, campaigns.withColumn("num_opens", F.lit(0)), cutoff
    ).drop("opened")
    assert rows(open_probabilities(events, campaigns, cutoff).drop("opened")) == rows(
        expected
    )
    assert all(0 <= probability <= 1 for *_, probability in rows(expected))


def test_task_count_scales_with_mailings_without_changing_probabilities(
    spark, monkeypatch
):
    mailings = [
        (f"campaign {month}", None, f"contact {n}", month, n)
        for month in (2, 4, 8)
        for n in range(400)
    ]
    sent = [(*key, "Sent", datetime(2024, month, 1)) for *key, month, _ in mailings]
    opened = [
        (*key, "Opened", datetime(2024, month, 2))
        for *key, month, n in mailings
        if n % 9 < month
    ]
    tables = make_dataframe(spark, "email_events", sent + opened), make_dataframe(
        spark, "campaigns", []
    )
    expected = open_probabilities(*tables, date(2024, 7, 1))
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(layout, "_ROWS_PER_TASK", len(mailings) / n_tasks)
    result = open_probabilities(*tables, date(2024, 7, 1))
    assert (
        len(result.inputFiles()) > 2 * len(expected.inputFiles())
        and result.count() == 400
    )
    assert_same(result, expected)
