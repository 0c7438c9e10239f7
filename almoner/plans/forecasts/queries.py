"""Forecast queries over a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner import DEFAULT_AS_OF_YEAR
from almoner.plans.churches.queries import closed_gifts
from almoner.plans.forecasts import lifetime_value, monthly, next_year, opens
from almoner.plans.gifts.ledger import read_ledger
from almoner.sources.tables import read_table, read_tables


def donor_lapse_model(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Predict the probability that each prior-year donor lapses in the as-of year."""
    return next_year.lapse_probabilities(read_ledger(spark, data_dir), as_of_year)


def next_year_giving_model(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Predict each past donor's giving in the as-of year, to guide ask amounts."""
    return next_year.predicted_giving(read_ledger(spark, data_dir), as_of_year)


def donor_lifetime_value(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Estimate the present value of each donor's future giving."""
    accounts = read_table(spark, data_dir, "accounts")
    return lifetime_value.lifetime_value(
        read_ledger(spark, data_dir), accounts, as_of_year
    )


def email_open_model(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Predict each recipient's open probability for mailings sent on or after July 1 of the as-of year."""
    events, campaigns = read_tables(spark, data_dir, "email_events", "campaigns")
    return opens.open_probabilities(events, campaigns, cutoff=date(as_of_year, 7, 1))


def monthly_giving_forecast(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Return forecast and actual monthly closed giving in the as-of year for churches and other donors."""
    return monthly.monthly_forecast(closed_gifts(spark, data_dir), as_of_year)
