"""Run the appeal job against a folder of Parquet tables, writing output to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from almoner import DEFAULT_AS_OF_YEAR
from almoner.jobs.appeals.send_list import (
    LEFT_OUT,
    SEND_LIST,
    build_send_decisions,
    write_send_list,
)
from almoner.plans.donors.queries import assign_personas
from almoner.sources.scratch import create_scratch_folder
from almoner.sources.tables import read_tables
