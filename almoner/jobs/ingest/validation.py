"""Validate that delivered files have the columns required by the analyses."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.csv_text import (
    BYTE_ORDER_MARK,
    is_well_quoted,
    split_fields,
    unquote,
)
from almoner.functions.text import ascii_lower
from almoner.sources.entities import ENTITIES, REQUIRED_FIELDS, Field

FILE_KEY = ["delivery_id", "entity"]
OK = "ok"


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with ``headers``: its lowercase column names, with aliases mapped to their
    canonical spelling. ``headers`` is null if the header line is missing, empty or incorrectly quoted.
    """
    header_aliases = {
        alias: field.accepted_headers[0]
        for entity in ENTITIES
        for field in entity.source_fields
        for alias in field.accepted_headers[1:]
    }
    alias_map = F.map_from_arrays(
        F.lit(list(header_aliases)), F.lit(list(header_aliases.values()))
    )

    text = ascii_lower(F.regexp_replace("csv_text", f"^{BYTE_ORDER_MARK}", ""))
    # Null out and deduplicate data lines before the shuffle, leaving at most two rows per file.
    deduplicated = lines.select(
        *FILE_KEY, F.when(F.col("line_no") == 0, text).alias("header")
    ).distinct()
    header = F.col("header")
    names = F.transform(
        F.transform(split_fields(header), unquote),
        lambda name: F.coalesce(alias_map[name], name),
    )
    return (
        deduplicated.groupBy(*FILE_KEY)
        .agg(F.max(header).alias("header"))
        .select(
            *FILE_KEY,
            F.when((header != "") & is_well_quoted(header), names).alias("headers"),
        )
    )


def required_headers(fields: Iterable[Field]) -> Column:
    """Return the fields' headers as a sorted array literal, as ``with_status`` expects in the ``required`` column."""
    return F.lit(sorted(field.header for field in fields))


def with_status(files: DataFrame) -> DataFrame:
    """Check ``headers`` against ``required``, adding ``status`` and ``missing_columns`` (null if none are missing)."""
    missing = F.filter(
        "required", lambda name: ~F.array_contains("headers", ascii_lower(name))
    )
    status = (
        F.when(F.col("headers").isNull(), "unreadable")
        .when(F.col("missing_columns").isNotNull(), "missing_columns")
        .otherwise(OK)
    )
    with_missing_columns = files.withColumn(
        "missing_columns", F.nullif(F.array_join(missing, ", "), F.lit(""))
    )
    return with_missing_columns.withColumn("status", status)


def validate_deliveries(lines: DataFrame) -> DataFrame:
    """Return the status of each required file per delivery and analysis, and whether the analysis can run."""
    requirements = (
        F.struct(F.lit(analysis), F.lit(entity.name), required_headers(fields))
        for analysis, entities in REQUIRED_FIELDS.items()
        for entity, fields in entities.items()
    )
    is_known_entity = F.col("entity").isin(*(entity.name for entity in ENTITIES))
    headers_by_entity = F.map_from_entries(
        F.collect_list(F.when(is_known_entity, F.struct("entity", "headers")))
    )
    deliveries = (
        parse_file_headers(lines)
        .groupBy("delivery_id")
        .agg(headers_by_entity.alias("extracts"))
    )
    required_files = deliveries.select(
        "*", F.inline(F.array(*requirements)).alias("analysis", "entity", "required")
    )
    validated = with_status(
        required_files.withColumn("headers", F.col("extracts")[F.col("entity")])
    )
    status = F.when(
        F.map_contains_key("extracts", F.col("entity")), F.col("status")
    ).otherwise("missing_file")
    can_run = F.bool_and(F.col("status") == OK).over(
        Window.partitionBy("delivery_id", "analysis")
    )
    return validated.select(
        "delivery_id",
        "analysis",
        "entity",
        status.alias("status"),
        "missing_columns",
        can_run.alias("can_run"),
    )
