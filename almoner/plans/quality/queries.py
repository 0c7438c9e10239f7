"""Data quality queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from almoner import DEFAULT_AS_OF_YEAR
from almoner.plans.churches.queries import clean_accounts, closed_gifts
from almoner.plans.donors.queries import assign_personas
from almoner.plans.gifts.ledger import read_ledger
from almoner.plans.quality import audit, issues
from almoner.sources.tables import read_table, read_tables


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the analyses would silently drop, null out or duplicate, by issue type."""
    table_names = (
        "accounts",
        "opportunities",
        "addresses",
        "campaigns",
        "contacts",
        "email_events",
    )
    return issues.quality_report(*read_tables(spark, data_dir, *table_names))


def double_entered_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate gifts for manual review."""
    return issues.double_entered_gifts(read_ledger(spark, data_dir))


def last_close_reconciliation(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Return accounts whose recorded last gift date does not match the gift ledger."""
    accounts = read_table(spark, data_dir, "accounts")
    return issues.last_close_reconciliation(
        accounts, read_ledger(spark, data_dir), as_of_year
    )


def join_audit(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Count the input and output rows of each join to detect dropped rows or fan-out."""
    return audit.join_audit(
        *read_tables(spark, data_dir, "email_events", "campaigns", "contacts"),
        personas=assign_personas(spark, data_dir, as_of_year),
        ledger=read_ledger(spark, data_dir),
        clean_accounts=clean_accounts(spark, data_dir),
    )


def distinct_values(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """List the distinct record types, activities, gift years and personas to detect label drift."""
    return audit.distinct_values(
        record_type=read_table(spark, data_dir, "accounts"),
        activity=read_table(spark, data_dir, "email_events"),
        year=closed_gifts(spark, data_dir),
        persona=assign_personas(spark, data_dir, as_of_year),
    )
