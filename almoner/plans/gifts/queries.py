"""Ledger queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from almoner import DEFAULT_AS_OF_YEAR
from almoner.plans.gifts import ledger, patterns
from almoner.sources.tables import read_table


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each opportunity's amount as a decimal, returning null for invalid values."""
    return ledger.parse_ledger(
        read_table(spark, data_dir, "opportunities").select("row_no", "amount")
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each opportunity's close date and derive its year and month, returning null for invalid values."""
    return ledger.parse_ledger(
        read_table(spark, data_dir, "opportunities").select("row_no", "close_date")
    )


def closed_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all closed opportunities, including those without a known account or a date."""
    return ledger.closed_opportunities(ledger.read_ledger(spark, data_dir)).select(
        "row_no", "account_id", "amount", "close_date"
    )


def donor_recent_years(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Return each account's yearly gift counts and number of giving years over the last six years."""
    return patterns.recent_giving_by_year(
        ledger.read_ledger(spark, data_dir), as_of_year
    )


def donor_retention_cohorts(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Compute yearly retention and giving for each annual cohort of new donors."""
    return patterns.retention_cohorts(ledger.read_ledger(spark, data_dir), as_of_year)


def giving_gains_and_losses(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Attribute the year-over-year change in giving to new, recovered, upgraded, downgraded and lapsed donors."""
    return patterns.gains_and_losses(ledger.read_ledger(spark, data_dir), as_of_year)


def monthly_giving_runs(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Identify monthly donors from runs of consecutive giving months, and flag the runs that are still active."""
    return patterns.monthly_giving_runs(ledger.read_ledger(spark, data_dir), as_of_year)


def gift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of days between each donor's gifts."""
    return patterns.gift_intervals(ledger.read_ledger(spark, data_dir))


def weighted_pledges_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected value of open pledges per month."""
    return patterns.weighted_pledges(ledger.read_ledger(spark, data_dir))
