"""Data quality checks for issues in the exported data that the analyses silently ignore."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.arithmetic import MONEY_TOTAL_TYPE
from almoner.operators.joins import lookup_join
from almoner.plans.churches.accounts import first_gift_year
from almoner.plans.gifts.ledger import parse_ledger, received_gifts


def quality_report(
    accounts: DataFrame,
    opportunities: DataFrame,
    addresses: DataFrame,
    campaigns: DataFrame,
    contacts: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return one row per ``issue`` with the affected (``n_bad``) and total (``n_rows``) row counts of its table."""
    first_gift_years = accounts.select(first_gift_year().alias("year"))
    campaign_counts = campaigns.groupBy("campaign_id", "campaign_name").agg(
        F.count("*").alias("n")
    )
    reports = (
        count_opportunity_issues(opportunities, accounts),
        _count_issues(
            first_gift_years, "1", {"no_first_gift_year": "int(year IS NULL)"}
        ),
        _count_issues(
            addresses,
            "1",
            {"no_place": "int(mailing_state IS NULL OR mailing_city IS NULL)"},
        ),
        _count_issues(
            campaign_counts,
            "n",
            {
                "repeated_campaign": "if(campaign_id IS NULL OR campaign_name IS NULL, 0, n - 1)"
            },
        ),
        count_event_issues(events, campaigns, contacts),
    )
    return reduce(DataFrame.union, reports)


def count_opportunity_issues(
    opportunities: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count unparseable amounts and dates, unknown accounts and duplicate entries in a single pass."""
    entry_counts = opportunities.groupBy(
        "account_id", "amount", "close_date", "probability"
    ).agg(F.count("*").alias("n"))
    account_counts = (
        parse_ledger(entry_counts)
        .groupBy("account_id")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS n_different"),
            F.expr("sum(n) FILTER (WHERE amount IS NULL) AS no_amount"),
            F.expr("sum(n) FILTER (WHERE close_date IS NULL) AS no_date"),
        )
    )
    joined_df = account_counts.join(
        accounts.selectExpr("account_id", "true AS known"), "account_id", "left"
    )
    issue_exprs = {
        "no_amount": "no_amount",
        "no_date": "no_date",
        "unknown_account": "if(known, 0, n)",
        "repeated_gift": "n - n_different",
    }
    return _count_issues(joined_df, "n", issue_exprs)


def count_event_issues(
    events: DataFrame, campaigns: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Count unknown campaigns and contacts, campaign name mismatches and duplicate events in a single pass."""
    id_lookup = campaigns.selectExpr("campaign_id", "true AS known_id").distinct()
    name_lookup = campaigns.selectExpr(
        "campaign_id", "campaign_name", "true AS known_name"
    ).distinct()
    flagged_events = lookup_join(
        lookup_join(events, id_lookup, "campaign_id"),
        name_lookup,
        ["campaign_id", "campaign_name"],
    )
    event_counts = flagged_events.groupBy(
        "campaign_id", "contact_id", "activity", "activity_at"
    ).agg(
        F.count("*").alias("n"),
        F.count("known_id").alias("known_id"),
        F.count("known_name").alias("known_name"),
    )
    contact_counts = event_counts.groupBy("contact_id").agg(
        F.count("*").alias("n_different"),
        *(F.sum(name).alias(name) for name in ("n", "known_id", "known_name")),
    )
    joined_df = contact_counts.join(
        contacts.selectExpr("contact_id", "true AS known"), "contact_id", "left"
    )
    issue_exprs = {
        "unknown_campaign": "n - known_id",
        "name_mismatch": "known_id - known_name",
        "unknown_contact": "if(known, 0, n)",
        "repeated_event": "n - n_different",
    }
    return _count_issues(joined_df, "n", issue_exprs)


def _count_issues(
    df: DataFrame, total_expr: str, issue_exprs: Mapping[str, str]
) -> DataFrame:
    """Sum affected and total rows per issue. Each SQL expression gives a count of source rows per row of ``df``."""
    count_structs = ", ".join(
        f"struct('{issue}' AS issue, coalesce(sum({bad_expr}), 0) AS n_bad, coalesce(sum({total_expr}), 0) AS n_rows)"
        for issue, bad_expr in issue_exprs.items()
    )
    return df.selectExpr(f"array({count_structs}) AS counts").select(F.inline("counts"))


def double_entered_gifts(ledger: DataFrame) -> DataFrame:
    """Find duplicate received gifts by account, date and amount, regardless of their source formatting.
    Return each group's first and last row number, its entry count, and the excess amount due to duplicates.
    """
    entry_counts = (
        received_gifts(ledger)
        .groupBy("account_id", "close_date", "amount")
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            F.count("*").alias("n_entries"),
        )
    )
    return entry_counts.filter("n_entries > 1").withColumn(
        "excess", F.expr("amount * (n_entries - 1)").cast(MONEY_TOTAL_TYPE)
    )


def last_close_reconciliation(
    accounts: DataFrame, ledger: DataFrame, as_of_year: int
) -> DataFrame:
    """Return accounts whose recorded last gift date differs from their latest received gift, with the mismatch type."""
    latest_gift_dates = (
        received_gifts(ledger)
        .filter(F.col("year") <= as_of_year)
        .groupBy("account_id")
        .agg(F.max("close_date").alias("ledger_date"))
    )
    recorded_date = F.col("last_close_date")
    ledger_date = F.col("ledger_date")
    finding = (
        F.when(recorded_date.isNull(), "not_recorded")
        .when(ledger_date.isNull(), "no_gift")
        .when(recorded_date < ledger_date, "behind")
        .otherwise("ahead")
    )
    mismatches = accounts.join(latest_gift_dates, "account_id", "left").filter(
        ~recorded_date.eqNullSafe(ledger_date)
    )
    return mismatches.select(
        "account_id", recorded_date, ledger_date, finding.alias("finding")
    )
