"""Contact queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from almoner import DEFAULT_AS_OF_YEAR
from almoner.plans.contacts import identity, win_back
from almoner.plans.gifts.ledger import read_ledger
from almoner.sources.tables import read_table, read_tables


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts by shared email address and compute each cluster's total giving."""
    return identity.identity_clusters(read_table(spark, data_dir, "contacts"))


def win_back_list(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Return donors who gave last year but not since, and who may still be emailed."""
    contacts, events = read_tables(spark, data_dir, "contacts", "email_events")
    return win_back.win_back_list(
        read_ledger(spark, data_dir), contacts, events, as_of_year
    )
