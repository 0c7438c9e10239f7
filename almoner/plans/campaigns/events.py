"""Enrichment and aggregation of tracked email events.

An *enriched event* is an event joined to every campaign row with the same ID and name, and to its contact.
The campaign's counters and the contact's lifetime giving repeat on each row, so sums over enriched events
are event-weighted metrics, not attributed revenue. ``enrich_events`` returns these rows. The reports use
``aggregate_events``, which computes their sums without materializing them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.operators.joins import HotKeys, lookup_join
from almoner.sources.scratch import materialize

SENT = "Sent"
OPENED = "Opened"
CLICKED = "Clicked"
UNSUBSCRIBED = "Unsubscribed"

_CAMPAIGN_KEY = ["campaign_id", "campaign_name"]
_CAMPAIGN_COUNTERS = ("num_opens", "num_clicks", "num_recipients", "num_unsubscribed")
_SUMMED_COUNTERS = ("num_opens", "num_clicks", "num_unsubscribed")
_CONTACT_FIELDS = ("gender", "last_gift_date", "total_gifts")
_EVENT_FIELDS = (
    "campaign_id",
    "event_campaign_name",
    "contact_id",
    "activity",
    "activity_at",
    "activity_cat",
)

ENRICHED_COLUMNS = (
    *_EVENT_FIELDS,
    "campaign_name",
    *_CAMPAIGN_COUNTERS,
    *_CONTACT_FIELDS,
)


def has_activity(*activities: str) -> Column:
    """Return a predicate for events whose activity exactly matches one of ``activities``."""
    return F.col("activity").isin(*activities)


def activity_category() -> Column:
    """Categorize the activity as ``Unsubscribed``, or ``Others`` for any other value, including null."""
    return (
        F.when(has_activity(UNSUBSCRIBED), UNSUBSCRIBED)
        .otherwise("Others")
        .alias("activity_cat")
    )


def filter_valid_opens(events: DataFrame) -> DataFrame:
    """Return open events with a non-null campaign ID, contact ID and timestamp."""
    return events.filter(has_activity(OPENED)).filter(
        "campaign_id IS NOT NULL AND contact_id IS NOT NULL AND activity_at IS NOT NULL"
    )


def collect_campaign_ids(top_campaigns: DataFrame) -> list[str]:
    """Collect the distinct non-null campaign IDs of a top-k result into a sorted list."""
    return sorted(
        {row.campaign_id for row in top_campaigns.select("campaign_id").collect()}
        - {None}
    )


def filter_by_campaigns(events: DataFrame, campaign_ids: Sequence[str]) -> DataFrame:
    """Filter events to a few campaigns. Unlike a join, the filter is pushed down to the scan and can skip files."""
    return events.filter(F.col("campaign_id").isin(list(campaign_ids)))


def with_contacts(
    events: DataFrame,
    contacts: DataFrame,
    personas: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the contact's gender, last gift date and lifetime giving, and its persona if ``personas`` is given.

    Contacts are joined to personas first, so that the events are joined only once.
    """
    contact_lookup = contacts.select("contact_id", *_CONTACT_FIELDS)
    if personas is not None:
        contact_lookup = materialize(
            contact_lookup.join(_key_by_contact_id(personas), "contact_id", "full")
        )
    return lookup_join(events, contact_lookup, "contact_id", hot_keys=hot_keys)


def _key_by_contact_id(personas: DataFrame) -> DataFrame:
    """Alias the donor's ``account_id`` as ``contact_id``, the only join key between personas and contacts."""
    return personas.selectExpr("account_id AS contact_id", "persona")


def enrich_events(
    events: DataFrame,
    campaigns: DataFrame,
    contacts: DataFrame,
    personas: DataFrame | None = None,
) -> DataFrame:
    """Left-join events to contacts and campaigns. Unmatched events are kept once, with nulls in the missing fields."""
    categorized = events.select("*", activity_category()).withColumnRenamed(
        "campaign_name", "event_campaign_name"
    )
    campaign_lookup = campaigns.selectExpr(
        *_CAMPAIGN_KEY, "campaign_name AS event_campaign_name", *_CAMPAIGN_COUNTERS
    )
    join_keys = ["campaign_id", "event_campaign_name"]
    hot_keys = HotKeys(categorized, ["contact_id"], join_keys)
    joined = lookup_join(
        with_contacts(categorized, contacts, personas, hot_keys),
        campaign_lookup,
        join_keys,
        hot_keys=hot_keys,
    )
    return joined.select(*ENRICHED_COLUMNS, *([] if personas is None else ["persona"]))


def count_events_per_contact(
    events: DataFrame, campaigns: DataFrame, contacts: DataFrame | None = None
) -> DataFrame:
    """Count enriched events per contact, including the null contact ID, without materializing them.

    Returns ``contact_id, n_events, opens``. If ``contacts`` is omitted, contacts are assumed to have no duplicates.
    """
    campaign_counts = campaigns.groupBy(*_CAMPAIGN_KEY).agg(
        F.count("*").alias("copies")
    )
    rows = lookup_join(events, campaign_counts, _CAMPAIGN_KEY).selectExpr(
        "contact_id", "activity", "coalesce(copies, 1) AS n"
    )
    if contacts is not None:
        rows = rows.unionByName(
            contacts.select("contact_id").dropna(), allowMissingColumns=True
        )
    contact_count_sql = "greatest(count_if(n IS NULL), 1)"
    agg_exprs = (
        f"sum(n) * {contact_count_sql} AS n_events",
        f"sum(if(activity = '{OPENED}', n, 0)) * {contact_count_sql} AS opens",
    )
    return (
        rows.groupBy("contact_id").agg(*map(F.expr, agg_exprs)).filter("n_events > 0")
    )


def count_events_per_persona(
    contact_counts: DataFrame, personas: DataFrame
) -> DataFrame:
    """Aggregate ``count_events_per_contact`` output to ``persona, n_events, opens``. Non-donors have a null persona.

    The input has one row per contact, so even a mail scanner with a third of all events does not skew the join.
    """
    joined = contact_counts.join(_key_by_contact_id(personas), "contact_id", "left")
    return joined.groupBy("persona").agg(
        *(F.sum(name).alias(name) for name in ("n_events", "opens"))
    )


def aggregate_events(events: DataFrame, campaigns: DataFrame, *by: str) -> DataFrame:
    """Compute additive measures of the enriched events, in a few rows per ``campaign_id`` and value of ``by``.

    ``n_tracked`` counts events before the join to campaigns and ``n_events`` after. Each summed counter, and
    ``total_gifts`` if present, is returned as a sum and a non-null count, ``<name>_count``.
    ``campaign_name`` and ``num_recipients`` come from a matching campaign row.

    Both sides are pre-aggregated, and their sums are scaled by the other side's row count after the join, so
    neither large mailings nor duplicate campaign rows increase the size of the join.
    """
    gift_columns = ["total_gifts"] if "total_gifts" in events.columns else []

    def build_sum_and_count_exprs(columns: Sequence[str]) -> list[Column]:
        return [
            F.expr(sql)
            for name in columns
            for sql in (f"sum({name}) AS {name}", f"count({name}) AS {name}_count")
        ]

    def build_scaled_exprs(columns: Sequence[str], multiplier: str) -> list[str]:
        measures = (measure for name in columns for measure in (name, f"{name}_count"))
        return [
            f"coalesce({measure}, 0) * {multiplier} AS {measure}"
            for measure in measures
        ]

    event_totals = events.groupBy(*_CAMPAIGN_KEY, *by).agg(
        F.count("*").alias("n_tracked"), *build_sum_and_count_exprs(gift_columns)
    )
    # Cast to decimal because a counter multiplied by a mailing's event count can overflow a bigint.
    decimal_campaigns = campaigns.withColumns(
        {name: F.col(name).cast("decimal(19,0)") for name in _SUMMED_COUNTERS}
    )
    campaign_totals = decimal_campaigns.groupBy(*_CAMPAIGN_KEY).agg(
        F.count("*").alias("copies"),
        F.max("num_recipients").alias("num_recipients"),
        *build_sum_and_count_exprs(_SUMMED_COUNTERS),
    )
    return event_totals.join(campaign_totals, _CAMPAIGN_KEY, "left").selectExpr(
        "campaign_id",
        *by,
        "if(copies > 0, campaign_name, NULL) AS campaign_name",
        "num_recipients",
        "n_tracked",
        "n_tracked * coalesce(copies, 1) AS n_events",
        *build_scaled_exprs(_SUMMED_COUNTERS, "n_tracked"),
        *build_scaled_exprs(gift_columns, "coalesce(copies, 1)"),
    )
