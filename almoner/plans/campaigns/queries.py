"""Email campaign queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from almoner import DEFAULT_AS_OF_YEAR
from almoner.plans.campaigns import (
    attribution,
    audiences,
    bins,
    gift_weeks,
    lift,
    rankings,
)
from almoner.plans.campaigns.events import (
    OPENED,
    collect_campaign_ids,
    enrich_events,
    count_events_per_contact,
    count_events_per_persona,
    has_activity,
    filter_by_campaigns,
    aggregate_events,
    with_contacts,
)
from almoner.plans.churches.queries import closed_gifts
from almoner.plans.donors.queries import assign_personas
from almoner.plans.gifts.ledger import read_ledger, received_gifts
from almoner.sources.tables import read_table, read_tables


def enrich_email_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tracked event enriched with its campaign's counters and its contact's giving."""
    return enrich_events(*_read_email_tables(spark, data_dir))


def events_with_personas(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Return enriched events with their contact's persona, which is null for non-donors."""
    return enrich_events(
        *_read_email_tables(spark, data_dir),
        assign_personas(spark, data_dir, as_of_year)
    )


def top_campaigns_by_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by their audience's event-weighted lifetime giving."""
    return rankings.top_by_gifts(_load_event_totals_with_giving(spark, data_dir))


def gifts_by_opens_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum giving for the top five campaigns in ten equal-width bins of their open counters."""
    events, campaigns, contacts = _read_email_tables(spark, data_dir)
    return bins.gifts_by_opens_bin(with_contacts(events, contacts), campaigns)


def gifts_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum contacts' lifetime giving per campaign and activity, and per campaign and activity category."""
    return rankings.gifts_by_activity(
        _load_event_totals_with_giving(spark, data_dir, "activity")
    )


def top_campaigns_per_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by event-weighted giving for each activity."""
    return rankings.top_per_activity(
        _load_event_totals_with_giving(spark, data_dir, "activity")
    )


def top_campaigns_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by event-weighted giving per activity category (unsubscribes and others)."""
    return rankings.top_per_category(
        _load_event_totals_with_giving(spark, data_dir, "activity")
    )


def gender_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize opens, clicks and giving for female and male contacts."""
    return rankings.gender_engagement(
        _load_event_totals_with_giving(spark, data_dir, "gender")
    )


def top_campaigns_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by event count per activity category (unsubscribes and others)."""
    return rankings.top_by_count(_load_event_totals(spark, data_dir, "activity"))


def top_opened_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by tracked opens."""
    return rankings.top_opened(_load_event_totals(spark, data_dir, "activity"))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each campaign's open, click and unsubscribe counters over its tracked events."""
    return rankings.summarize_performance(_load_event_totals(spark, data_dir))


def top_unsubscribed_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by event-weighted unsubscribe counter."""
    return rankings.top_unsubscribed(_load_event_totals(spark, data_dir))


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five campaigns by opens and clicks, with display labels."""
    return rankings.campaign_summary(read_table(spark, data_dir, "campaigns"))


def opens_by_persona(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Rank donor personas by email opens."""
    events, campaigns = read_tables(spark, data_dir, "email_events", "campaigns")
    personas = assign_personas(spark, data_dir, as_of_year)
    opens_per_contact = count_events_per_contact(
        events.filter(has_activity(OPENED)), campaigns
    )
    return rankings.opens_by_persona(
        count_events_per_persona(opens_per_contact, personas)
    )


def opened_count_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each open, count the opens by contacts whose last gift date is in the same trailing week."""
    events, campaigns, contacts = _read_email_tables(spark, data_dir)
    return gift_weeks.with_window_open_count(
        enrich_events(events.filter(has_activity(OPENED)), campaigns, contacts)
    )


def avg_gifts_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event of the ten most opened campaigns, average opener giving over its trailing last-gift week."""
    events, campaigns, contacts = _read_email_tables(spark, data_dir)
    events = filter_by_campaigns(
        events, collect_campaign_ids(top_opened_campaigns(spark, data_dir))
    )
    return gift_weeks.event_opener_giving(enrich_events(events, campaigns, contacts))


def campaign_avg_gifts_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean trailing-week giving for the ten most opened campaigns."""
    events, campaigns, contacts = _read_email_tables(spark, data_dir)
    campaign_ids = collect_campaign_ids(top_opened_campaigns(spark, data_dir))
    masked_events = gift_weeks.mask_non_open_giving(
        with_contacts(filter_by_campaigns(events, campaign_ids), contacts)
    )
    return gift_weeks.campaign_opener_giving(
        aggregate_events(masked_events, campaigns, gift_weeks.DATE_COLUMN), campaign_ids
    )


def campaign_gifts_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's seven-day donation total for the top five campaigns by open counter."""
    events, campaigns, contacts = _read_email_tables(spark, data_dir)
    campaign_ids = collect_campaign_ids(rankings.highest_campaigns(campaigns))
    daily_totals = aggregate_events(
        with_contacts(filter_by_campaigns(events, campaign_ids), contacts),
        campaigns,
        gift_weeks.DATE_COLUMN,
    )
    return gift_weeks.campaign_window_giving(daily_totals, campaign_ids)


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct openers per campaign, per month and overall."""
    return audiences.estimate_reach(read_table(spark, data_dir, "email_events"))


def campaign_persona_funnel(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Count distinct contacts with sent, opened, clicked and unsubscribed events per campaign and persona."""
    events = read_table(spark, data_dir, "email_events")
    return audiences.persona_funnel(
        events, assign_personas(spark, data_dir, as_of_year)
    )


def mailing_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open and unsubscribe rates by the number of mailings sent to the contact in the preceding 30 days."""
    return audiences.mailing_fatigue(read_table(spark, data_dir, "email_events"))


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience overlap for campaign pairs that share openers."""
    return audiences.audience_overlap(read_table(spark, data_dir, "email_events"))


def gift_attribution_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute received gifts to the last campaign their donor opened in the preceding week."""
    gifts = received_gifts(read_ledger(spark, data_dir))
    return attribution.last_open_attribution(
        gifts, read_table(spark, data_dir, "email_events")
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute giving to campaigns using donors' full sequences of opens."""
    events = read_table(spark, data_dir, "email_events")
    return attribution.multi_touch_attribution(closed_gifts(spark, data_dir), events)


def campaign_giving_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's lift in donation rate for openers over comparable non-openers."""
    events, accounts = read_tables(spark, data_dir, "email_events", "accounts")
    return lift.giving_lift(
        events, received_gifts(read_ledger(spark, data_dir)), accounts
    )


def _read_email_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "email_events", "campaigns", "contacts")


def _load_event_totals(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return aggregate_events(
        *read_tables(spark, data_dir, "email_events", "campaigns"), *by
    )


def _load_event_totals_with_giving(
    spark: SparkSession, data_dir: str, *by: str
) -> DataFrame:
    events, campaigns, contacts = _read_email_tables(spark, data_dir)
    return aggregate_events(with_contacts(events, contacts), campaigns, *by)
