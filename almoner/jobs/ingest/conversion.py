"""Convert a directory of CSV extracts to the Parquet tables that the named queries read."""

from pyspark.sql import functions as F

from almoner.sources.entities import ENTITIES, ROW_NO
from almoner.sources.extracts import find_extract, read_extract
from almoner.sources.locations import Location


def convert_extracts(extracts_dir: Location, tables_dir: Location) -> list[str]:
    """Write a Parquet table for each extract found and return the table names. The tables must not already exist.

    Missing optional columns are read as null. Row numbers are generated if the extract has no index column.
    A corrupt extract raises ``DamagedFileError`` before its table is written.
    """
    extracts = {
        entity: extract
        for entity in ENTITIES
        if (extract := find_extract(extracts_dir, entity))
    }
    if not extracts:
        raise FileNotFoundError(f"There are no extracts in {extracts_dir.path}")
    for entity, extract in extracts.items():
        df = read_extract(extract, entity)
        if missing := [
            field.header
            for field in entity.source_fields
            if field.name not in df.columns
        ]:
            raise ValueError(f"{extract.name} is missing columns: {', '.join(missing)}")
        if ROW_NO in entity.fields and ROW_NO.name not in df.columns:
            df = df.withColumn(ROW_NO.name, F.monotonically_increasing_id())
        df.write.parquet((tables_dir / f"{entity.name}.parquet").path)
    return [entity.name for entity in extracts]
