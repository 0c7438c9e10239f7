"""Run the ledger cleanup against a folder of Parquet tables, writing output to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from almoner.jobs.cleanup.ledger import (
    classify_opportunities,
    read_statuses,
    write_clean_ledger,
)
from almoner.sources.scratch import create_scratch_folder
from almoner.sources.tables import read_tables


def gift_ledger_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opportunity's status: kept in the clean ledger, or the reason it was excluded."""
    folder = create_scratch_folder(spark, "cleanup")
    write_clean_ledger(
        classify_opportunities(
            *read_tables(spark, data_dir, "opportunities", "accounts")
        ),
        folder,
    )
    return read_statuses(folder)
