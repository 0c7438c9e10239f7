"""Run the branch reports against a folder of Parquet tables, writing output to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from almoner import DEFAULT_AS_OF_YEAR
from almoner.jobs.branches.reports import FIGURES, write_branch_reports
from almoner.sources.scratch import create_scratch_folder
from almoner.sources.tables import read_table
