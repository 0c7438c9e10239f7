"""Readers for CRM exports stored as Parquet, one ``<name>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from almoner.sources.entities import ENTITIES

SCHEMAS = {
    **{entity.name: entity.schema for entity in ENTITIES},
    # Contact change records, numbered in arrival order.
    "contact_updates": (
        "update_no bigint, contact_id string, modified_at timestamp_ntz, is_deleted boolean, "
        "gender string, last_gift_date date, total_gifts decimal(18,2)"
    ),
    # Raw records of the CSV files that branch offices deliver; line 0 of each file is its header.
    "extract_lines": "delivery_id bigint, entity string, line_no int, csv_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema, so no file is opened until an action runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
