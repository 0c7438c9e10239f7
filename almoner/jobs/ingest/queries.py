"""Validation and ingestion jobs over a directory of Parquet tables. Output is written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from almoner.jobs.ingest.records import explode_record_values
from almoner.jobs.ingest.validation import validate_deliveries
from almoner.jobs.ingest.warehouse import Warehouse
from almoner.sources.entities import CONTACTS
from almoner.sources.scratch import create_scratch_folder
from almoner.sources.tables import read_table


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivery has the files and columns required by each analysis."""
    return validate_deliveries(read_table(spark, data_dir, "extract_lines"))


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered extracts and return every accepted value with its canonical column name."""
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    warehouse.load(read_table(spark, data_dir, "extract_lines"))
    return explode_record_values(warehouse.read("records"))
