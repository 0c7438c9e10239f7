"""Church comparison queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from almoner import DEFAULT_AS_OF_YEAR
from almoner.plans.churches import accounts, series
from almoner.plans.donors.queries import assign_personas
from almoner.plans.gifts.ledger import read_ledger
from almoner.sources.tables import read_table


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts with a usable first-gift year, with religious institutions flagged."""
    return accounts.clean_accounts(read_table(spark, data_dir, "accounts"))


def closed_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed, dated gifts for valid accounts, with each account's church flag."""
    gifts = accounts.closed_gifts(
        read_ledger(spark, data_dir), clean_accounts(spark, data_dir)
    )
    return gifts.select(
        "row_no", "account_id", "amount", "close_date", "year", "month", "is_church"
    )


def donors_gained_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new church and non-church donors per year."""
    return series.donors_gained_per_year(clean_accounts(spark, data_dir))


def closed_amount_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum closed church and non-church gifts by year."""
    return series.amount_by_year(_load_monthly_giving(spark, data_dir))


def closed_amount_by_month(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Sum closed church and non-church gifts by month of year, across recent years."""
    return series.amount_by_month(_load_monthly_giving(spark, data_dir), as_of_year)


def label_church_series(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Format the yearly and monthly amounts as abbreviated currency labels, with month names."""
    return series.format_amount_labels(
        _load_monthly_giving(spark, data_dir), as_of_year
    )


def church_giving_trailing_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and trailing-week closed gift totals for church and non-church donors."""
    return series.daily_and_trailing_giving(
        _load_closed_totals(spark, data_dir, "close_date").dropna(subset="close_date")
    )


def church_persona_cube(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Aggregate church and non-church donors by persona, with subtotals."""
    return series.persona_cube(
        assign_personas(spark, data_dir, as_of_year), clean_accounts(spark, data_dir)
    )


def _load_closed_totals(spark: SparkSession, data_dir: str, *periods: str) -> DataFrame:
    return accounts.aggregate_closed_gifts(
        read_ledger(spark, data_dir), clean_accounts(spark, data_dir), *periods
    )


def _load_monthly_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly totals into a single partition, since there are only two rows per calendar month."""
    return series.monthly_giving(
        _load_closed_totals(spark, data_dir, "year", "month").repartition(1)
    )
