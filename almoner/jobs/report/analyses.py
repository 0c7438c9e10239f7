"""The report's three analyses, which transform staged extracts into output tables.

Each analysis aggregates its largest extract into small materialized tables and derives its outputs from those.
Row counts for logging are collected while the tables are written.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.arithmetic import sum_or_zero
from almoner.jobs.report.journal import Journal
from almoner.jobs.report.staging import StagedExtract
from almoner.operators.layout import coalesce_if_small
from almoner.plans.campaigns import gift_weeks, rankings
from almoner.plans.campaigns.events import (
    collect_campaign_ids,
    count_events_per_contact,
    count_events_per_persona,
    aggregate_events,
    with_contacts,
)
from almoner.plans.churches import series
from almoner.plans.churches.accounts import clean_accounts, aggregate_closed_gifts
from almoner.plans.donors import profile, reports, standing
from almoner.plans.donors.personas import RankedDonors
from almoner.plans.gifts.ledger import with_year_and_month
from almoner.sources.entities import (
    ACCOUNTS,
    ADDRESSES,
    CAMPAIGNS,
    CONTACTS,
    EMAIL_EVENTS,
    OPPORTUNITIES,
    Entity,
)
from almoner.sources.scratch import materialize, materialize_with_totals

# Output tables for each analysis, with the analyses in execution order.
OUTPUTS = {
    "persona": (
        "donor_values",
        "donor_quantiles",
        "potential_donors",
        "accounts_with_personas",
        "address_distribution",
        "donor_histograms",
        "persona_summary",
        "donor_leaderboard",
    ),
    "campaign": (
        "top_campaigns_per_activity",
        "top_campaigns_per_category",
        "top_campaigns_by_count",
        "gender_engagement",
        "campaign_summary",
        "campaign_gifts_7d",
        "opens_by_persona",
    ),
    "church": ("donors_gained", "amount_by_year", "amount_by_month"),
}

_MATCH_MESSAGES = {
    "events_before": "After matching: {} events",
    "personas": "There are {} personas to match them to",
    "events_after": "After matching personas: {} events",
    "events_matched": "{} events have a persona",
    "events_opened": "{} events are opens",
}

# Returns an entity's staged extract, blocking until it is ready.
Extracts = Callable[[Entity], StagedExtract]
# Named summary tables, each yielded as soon as it can be computed. Tables not in OUTPUTS are only logged.
Summaries = Iterator[tuple[str, DataFrame]]


class Personas(NamedTuple):
    """A DataFrame with ``account_id`` and ``persona`` columns, and its row count."""

    rows: DataFrame
    n_rows: int


class DonorBase(NamedTuple):
    """Materialized profiles for all accounts, and ranked profiles for donors."""

    profiles: DataFrame
    donors: RankedDonors


def build_donor_base(
    get_extract: Extracts, as_of_year: int, journal: Journal
) -> DonorBase:
    """Build the donor profiles shared by the persona and campaign analyses, and log the persona cut points."""
    profiles = _materialize_and_coalesce(
        profile.full_profile(
            with_year_and_month(get_extract(OPPORTUNITIES).rows), as_of_year
        )
    )
    donors = RankedDonors(profile.value_donors(profiles))
    cut_points = {
        name: None if value is None else float(value)
        for name, value in donors.cut_points.items()
    }
    cut_points_text = ", ".join(
        f"{name} = {value}" for name, value in cut_points.items()
    )
    journal.note(
        "cut_points", f"The personas are cut at {cut_points_text}", **cut_points
    )
    if not donors.n_personas:
        journal.log(
            "No donor gets a persona: no account has both net giving and a dated gift",
            logging.WARNING,
        )
    return DonorBase(profiles, donors)


def build_persona_details(
    get_extract: Extracts, donor_base: DonorBase
) -> dict[str, DataFrame]:
    """Build the outputs that scale with the input: ranked donors with personas, accounts, prospects and locations."""
    donor_values = donor_base.donors.values()
    address_distribution = reports.address_distribution(
        coalesce_if_small(get_extract(ADDRESSES).rows)
    )
    return {
        "accounts_with_personas": reports.accounts_with_personas(
            get_extract(ACCOUNTS).rows, donor_values
        ),
        "donor_values": donor_values,
        "potential_donors": profile.potential_donors(donor_base.profiles),
        "address_distribution": address_distribution.orderBy("state", "city"),
    }


def build_persona_summaries(donors: RankedDonors) -> Summaries:
    """Yield the donor and persona summary tables."""
    personas = donors.personas()
    yield "donor_leaderboard", reports.leaderboard(personas)
    yield "persona_summary", reports.persona_summary(personas)
    yield "donor_quantiles", standing.quantile_table(donors.spread)
    yield "donor_histograms", reports.histograms(personas)


def build_campaign_summaries(get_extract: Extracts, journal: Journal) -> Summaries:
    """Yield the campaign rankings and metrics."""
    events, campaigns, contacts = (
        get_extract(entity).rows for entity in (EMAIL_EVENTS, CAMPAIGNS, CONTACTS)
    )
    n_events, n_campaigns, n_contacts = (
        get_extract(entity).n_rows for entity in (EMAIL_EVENTS, CAMPAIGNS, CONTACTS)
    )
    journal.log(
        f"Before matching: {n_events} events, {n_campaigns} campaigns, {n_contacts} contacts"
    )

    campaigns = coalesce_if_small(campaigns)
    yield "campaign_summary", rankings.campaign_summary(campaigns)
    top_ids = collect_campaign_ids(rankings.highest_campaigns(campaigns))
    # Null out dates and genders that no output uses, to reduce the cardinality of the aggregation.
    joined = with_contacts(events, contacts).withColumns(
        {
            gift_weeks.DATE_COLUMN: F.when(
                F.col("campaign_id").isin(top_ids), F.col(gift_weeks.DATE_COLUMN)
            ),
            "gender": F.when(
                F.col("gender").isin(*rankings.COMPARED_GENDERS), F.col("gender")
            ),
        }
    )
    counts = aggregate_events(
        joined, campaigns, "activity", "gender", gift_weeks.DATE_COLUMN
    )
    counts, totals = _materialize_and_coalesce_with_totals(
        counts, events_before=sum_or_zero("n_events")
    )
    _log_matches(totals, journal)
    yield "campaign_gifts_7d", gift_weeks.campaign_window_giving(
        counts, top_ids
    ).orderBy(F.desc("total_gifts_7d"))
    yield "top_campaigns_per_activity", rankings.top_per_activity(counts)
    yield "top_campaigns_per_category", rankings.top_per_category(counts)
    yield "top_campaigns_by_count", rankings.top_by_count(counts)
    yield "gender_engagement", rankings.gender_engagement(counts)
    yield "activities", counts.groupBy("activity").agg(F.sum("n_events").alias("n"))


def persona_opens(
    get_extract: Extracts, personas: Personas | None, journal: Journal
) -> Summaries:
    """Yield ``opens_by_persona``, the only campaign table that requires personas. Skip it if they are unavailable."""
    if personas is None:
        journal.log(
            "There are no personas for this run, so opens_by_persona is left out",
            logging.WARNING,
        )
        return
    per_contact = count_events_per_contact(
        *(get_extract(entity).rows for entity in (EMAIL_EVENTS, CAMPAIGNS, CONTACTS))
    )
    per_persona, totals = _materialize_and_coalesce_with_totals(
        count_events_per_persona(per_contact, personas.rows),
        events_after=sum_or_zero("n_events"),
        events_matched=sum_or_zero(F.when(F.isnotnull("persona"), F.col("n_events"))),
        events_opened=sum_or_zero("opens"),
    )
    _log_matches({"personas": personas.n_rows, **totals}, journal)
    yield "opens_by_persona", rankings.opens_by_persona(per_persona)


def build_church_summaries(
    get_extract: Extracts, as_of_year: int, journal: Journal
) -> Summaries:
    """The three series that set religious institutions against other donors."""
    accounts = coalesce_if_small(get_extract(ACCOUNTS).rows)
    valid_accounts = clean_accounts(accounts)
    n_valid = get_extract(ACCOUNTS).n_usable("first_gift_year")
    yield "donors_gained", series.donors_gained_per_year(valid_accounts)
    yield "record_types", accounts.groupBy("record_type").agg(F.count("*").alias("n"))

    counts, totals = _materialize_and_coalesce_with_totals(
        aggregate_closed_gifts(
            with_year_and_month(get_extract(OPPORTUNITIES).rows),
            valid_accounts,
            "year",
            "month",
            how="left",
        ),
        closed=sum_or_zero("n_gifts"),
        matched=sum_or_zero(F.expr("if(is_church IS NULL, 0, n_gifts)")),
        dated=sum_or_zero(F.expr("if(is_church IS NULL OR year IS NULL, 0, n_gifts)")),
    )
    journal.log(
        f"Before matching: {totals['closed']} closed gifts, {n_valid} accounts with a first-gift year"
    )
    journal.log(
        f"After matching: {totals['matched']} closed gifts, {totals['dated']} of them dated"
    )
    if not n_valid:
        journal.log("No account has a usable first-gift year", logging.ERROR)
    if not totals["dated"]:
        journal.log("No closed gift with a usable close date is left", logging.ERROR)

    monthly = series.monthly_giving(counts.filter("is_church IS NOT NULL"))
    yield "amount_by_year", series.amount_by_year(monthly)
    yield "amount_by_month", series.amount_by_month(monthly, as_of_year)


def _log_matches(counts: Mapping[str, int], journal: Journal) -> None:
    for metric, count in counts.items():
        journal.note(metric, _MATCH_MESSAGES[metric].format(count), n=count)


def _materialize_and_coalesce(df: DataFrame) -> DataFrame:
    return coalesce_if_small(materialize(df))


def _materialize_and_coalesce_with_totals(
    df: DataFrame, **agg_exprs: Column
) -> tuple[DataFrame, dict]:
    materialized, totals = materialize_with_totals(df, **agg_exprs)
    return coalesce_if_small(materialized), totals
