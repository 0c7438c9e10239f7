"""Build a send list deduplicated by email address, with a reason for each excluded contact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.jobs.concurrency import run_concurrently
from almoner.operators.joins import lookup_join
from almoner.plans.campaigns.events import UNSUBSCRIBED, has_activity
from almoner.plans.contacts.identity import normalize_email
from almoner.plans.donors.personas import NO_PERSONA
from almoner.sources.csv_tables import write_csv_table
from almoner.sources.locations import Location
from almoner.sources.scratch import materialize

SEND_LIST, LEFT_OUT = "send_list", "left_out"


def build_send_decisions(
    contacts: DataFrame, events: DataFrame, personas: DataFrame
) -> DataFrame:
    """Return ``contact_id, address, persona, status`` per contact, where status is ``send`` or an exclusion reason.

    An opt-out or hard bounce suppresses the address for all contacts who share it. Otherwise, the eligible contact
    with the highest ``total_gifts`` is the recipient. Both rules are aggregations by address, so a heavily shared
    address, such as a front desk's, does not cause skew.
    """
    is_opt_out = has_activity(UNSUBSCRIBED, "Spam Complaint")
    is_hard_bounce = has_activity("Bounced") & F.col("bounce_reason").startswith("Hard")
    events_by_contact = events.filter(is_opt_out | is_hard_bounce).groupBy("contact_id")
    flags = events_by_contact.agg(
        F.bool_or(is_opt_out).alias("refused"),
        F.bool_or(is_hard_bounce).alias("bounced"),
    )
    contact_reason_sql = """CASE WHEN deceased THEN 'deceased' WHEN email_opt_out OR refused THEN 'opted_out'
        WHEN bounced THEN 'bounced' WHEN address IS NULL THEN 'no_address' END"""
    enriched_contacts = materialize(
        contacts.withColumn("address", normalize_email(F.col("email")))
        .join(flags, "contact_id", "left")
        .join(
            personas.selectExpr("account_id AS contact_id", "persona"),
            "contact_id",
            "left",
        )
        .selectExpr(
            "contact_id",
            "address",
            "total_gifts",
            f"coalesce(persona, '{NO_PERSONA}') AS persona",
            f"{contact_reason_sql} AS own_reason",
            "email_opt_out OR refused OR bounced AS closes_address",
        )
    )
    recipient_sort_key = F.struct(
        F.isnull("total_gifts"), -F.col("total_gifts"), "contact_id"
    )
    addresses = enriched_contacts.groupBy("address").agg(
        F.bool_or("closes_address").alias("is_closed"),
        F.min(F.when(F.isnull("own_reason"), recipient_sort_key))["contact_id"].alias(
            "recipient"
        ),
    )
    address_status_sql = "CASE WHEN is_closed THEN 'blocked_address' WHEN contact_id = recipient THEN 'send' ELSE 'duplicate' END"
    return lookup_join(
        enriched_contacts, addresses, "address", spread_by="hash(contact_id)"
    ).selectExpr(
        "contact_id",
        "address",
        "persona",
        f"coalesce(own_reason, {address_status_sql}) AS status",
    )


def write_send_list(decisions: DataFrame, folder: Location) -> None:
    """Write the ``send_list`` and ``left_out`` CSV tables, overwriting any previous output."""
    decisions = materialize(decisions)
    tables = {
        SEND_LIST: decisions.filter("status = 'send'"),
        LEFT_OUT: decisions.filter("status != 'send'"),
    }
    run_concurrently(
        folder.spark, lambda name: write_csv_table(tables[name], folder / name), tables
    )
