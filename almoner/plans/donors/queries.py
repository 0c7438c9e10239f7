"""Donor and persona queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner import DEFAULT_AS_OF_YEAR
from almoner.operators.layout import coalesce_if_small
from almoner.plans.donors import history, personas, profile
from almoner.plans.gifts.ledger import read_ledger
from almoner.sources.scratch import materialize, create_scratch_folder
from almoner.sources.tables import read_table

_HISTORY_YEARS = 6


def donor_profile(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Summarize each account's gift amounts, years, months and counts, with current and previous year metrics."""
    return profile.donor_profile(read_ledger(spark, data_dir), as_of_year)


def donor_tenure(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Return each account's age, dormancy and yearly giving rates."""
    return profile.full_profile(read_ledger(spark, data_dir), as_of_year).select(
        "account_id",
        "account_age",
        "dormancy_years",
        "average_total_donation",
        "average_time_between_donation",
    )


def value_donors(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Return profiles of accounts with positive net giving, including those with only undated gifts."""
    return profile.value_donors(
        profile.full_profile(read_ledger(spark, data_dir), as_of_year)
    )


def potential_donors(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Return profiles of prospects: accounts with opportunities but no positive net giving."""
    return profile.potential_donors(
        profile.full_profile(read_ledger(spark, data_dir), as_of_year)
    )


def persona_thresholds(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Compute the thresholds between value tiers, and between active and dormant donors."""
    donors = value_donors(spark, data_dir, as_of_year).select(
        *personas.SEGMENTATION_MEASURES
    )
    return personas.compute_thresholds(donors).select(
        *(F.col(name).cast("double") for name in personas.CUT_POINTS)
    )


def assign_personas(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Assign each donor a persona based on lifetime giving and dormancy."""
    return personas.donor_personas(read_ledger(spark, data_dir), as_of_year)


def approx_personas(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Assign personas using approximate thresholds, for when exact quantiles are too expensive."""
    donors = personas.donor_measures(read_ledger(spark, data_dir), as_of_year)
    return personas.assign_estimated_personas(donors).drop("persona_group")


def persona_control_sample(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Flag a deterministic sample of about 10% of each persona as a mailing holdout group."""
    return personas.flag_control_sample(assign_personas(spark, data_dir, as_of_year))


def persona_kmeans_refinement(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Cluster donors with k-means, initialized from the six personas."""
    return personas.refine_by_kmeans(_personas_with_counts(spark, data_dir, as_of_year))


def persona_history(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Backfill year-end personas for the last six years into a table partitioned by year, and return it."""
    table = create_scratch_folder(spark, "persona-history")
    years = range(as_of_year - _HISTORY_YEARS + 1, as_of_year + 1)
    history.backfill_history(read_ledger(spark, data_dir), years, table)
    return history.read_history(table)


def persona_migration(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Count persona transitions from the previous year to the as-of year."""
    years = (as_of_year - 1, as_of_year)
    return history.persona_migration(
        history.persona_history(read_ledger(spark, data_dir), years), *years
    )


def _personas_with_counts(
    spark: SparkSession, data_dir: str, as_of_year: int
) -> DataFrame:
    return personas.donor_personas(
        read_ledger(spark, data_dir), as_of_year, "non_zero_counts"
    )
