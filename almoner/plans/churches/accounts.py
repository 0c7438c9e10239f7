"""Which accounts are religious institutions, and which gifts count toward the comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.numbers import WHITE_SPACE, parse_year
from almoner.operators.joins import fits_broadcast, lookup_join
from almoner.plans.gifts.ledger import closed_opportunities

# Record types that identify a religious institution.
CHURCH_RECORD_TYPES = ("church", "temple", "religious institution")

SEGMENTS = ("church", "not_church")


def segment() -> Column:
    """Map ``is_church`` to its segment label."""
    return (
        F.when(F.col("is_church"), SEGMENTS[0]).otherwise(SEGMENTS[1]).alias("segment")
    )


def flag_churches(
    accounts: DataFrame, record_types: Sequence[str] = CHURCH_RECORD_TYPES
) -> DataFrame:
    """Add ``is_church`` by matching the full record type, ignoring case and surrounding whitespace."""
    type_pattern = "|".join(rf"\Q{record_type}\E" for record_type in record_types)
    matches = F.col("record_type").rlike(
        rf"(?i)\A{WHITE_SPACE}*+(?:{type_pattern}){WHITE_SPACE}*+\z"
    )
    return accounts.withColumn("is_church", F.coalesce(matches, F.lit(False)))


def first_gift_year() -> Column:
    """Parse the raw ``first_gift_year`` column, returning null for invalid values."""
    return parse_year(F.col("first_gift_year"))


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Add ``is_church`` and drop accounts with no valid first-gift year, excluding their gifts from church metrics."""
    flagged = flag_churches(accounts).withColumn("first_gift_year", first_gift_year())
    return flagged.select(
        "account_id", "record_type", "is_church", "first_gift_year"
    ).filter("first_gift_year IS NOT NULL")


def matched_opportunities(ledger: DataFrame, valid_accounts: DataFrame) -> DataFrame:
    """Inner join closed opportunities to the valid accounts, adding ``is_church``."""
    return lookup_join(
        closed_opportunities(ledger),
        valid_accounts.select("account_id", "is_church"),
        "account_id",
        "inner",
    )


def aggregate_closed_gifts(
    ledger: DataFrame, valid_accounts: DataFrame, *periods: str, how: str = "inner"
) -> DataFrame:
    """Aggregate ``matched_opportunities`` into ``n_gifts`` and ``amount`` by ``is_church`` and period (null if undated).
    With ``how="left"``, unmatched closed opportunities are included with a null ``is_church``.

    If the accounts are too large to broadcast, gifts are pre-aggregated by account. A skewed catch-all account then
    contributes one row per period, so the join needs no sampling or salting.
    """
    church_flags = valid_accounts.select("account_id", "is_church")
    sum_aggs = [F.sum(name).alias(name) for name in ("n_gifts", "amount")]
    closed = closed_opportunities(ledger).withColumn("n_gifts", F.lit(1))
    if not fits_broadcast(church_flags):
        closed = closed.groupBy("account_id", *periods).agg(*sum_aggs)
    return (
        closed.join(church_flags, "account_id", how)
        .groupBy("is_church", *periods)
        .agg(*sum_aggs)
    )


def closed_gifts(ledger: DataFrame, valid_accounts: DataFrame) -> DataFrame:
    """Return closed, dated rows for valid accounts, including refunds, unparseable amounts and duplicates."""
    return matched_opportunities(
        ledger.filter("close_date IS NOT NULL"), valid_accounts
    ).drop("probability")
