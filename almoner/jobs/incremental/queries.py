"""Incremental jobs over a directory of Parquet tables. Their stores are created in scratch space."""

from pyspark.sql import DataFrame, SparkSession

from almoner.jobs.incremental.contacts import ContactStore
from almoner.sources.scratch import create_scratch_folder
from almoner.sources.tables import read_table


def contact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts table with all inserts, updates and deletes from ``contact_updates`` applied."""
    store = ContactStore(create_scratch_folder(spark, "contacts"))
    store.start_from(read_table(spark, data_dir, "contacts"))
    store.apply_in_batches(read_table(spark, data_dir, "contact_updates"))
    return store.contacts()
