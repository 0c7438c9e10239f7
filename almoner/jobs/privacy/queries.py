"""Export a directory of Parquet tables as pseudonymised extracts in scratch space."""

from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession

from almoner import DEFAULT_AS_OF_YEAR
from almoner.jobs.privacy.pseudonyms import (
    build_pseudonym_register,
    write_pseudonymised_extracts,
)
from almoner.sources.entities import ENTITIES
from almoner.sources.scratch import create_scratch_folder
from almoner.sources.tables import read_table

# Ephemeral default secret. It is never persisted, so its pseudonyms are stable only within this process.
_PASSING_SECRET = token_bytes(32)


def pseudonymised_extracts(
    spark: SparkSession,
    data_dir: str,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
    secret: bytes = _PASSING_SECRET,
) -> DataFrame:
    """Write extracts without names or real IDs, then compute each pseudonym's row counts and persona from them."""
    folder = create_scratch_folder(spark, "pseudonymised")
    tables = {entity: read_table(spark, data_dir, entity.name) for entity in ENTITIES}
    write_pseudonymised_extracts(tables, folder, secret)
    return build_pseudonym_register(folder, as_of_year)
