"""Parse the raw lines of delivered CSV files and map their values to canonical column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.csv_text import (
    is_well_quoted,
    null_if_missing,
    split_fields,
    unquote,
)
from almoner.jobs.ingest.validation import (
    FILE_KEY,
    OK,
    parse_file_headers,
    required_headers,
    with_status,
)
from almoner.operators.joins import lookup_join
from almoner.sources.entities import ENTITIES, Entity
from almoner.sources.extracts import typed_value

RECORD_KEY = [*FILE_KEY, "line_no"]


def detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's ``status``, its field count and the ``positions`` of its entity's columns."""
    required = _lookup_by_entity(lambda entity: required_headers(entity.source_fields))
    expected = _lookup_by_entity(
        lambda entity: F.lit(
            [field.accepted_headers[0] for field in entity.source_fields]
        )
    )
    return with_status(
        parse_file_headers(lines).withColumn("required", required)
    ).select(
        *FILE_KEY,
        F.when(F.col("required").isNull(), "unknown_entity")
        .otherwise(F.col("status"))
        .alias("status"),
        "missing_columns",
        F.size("headers").alias("n_fields"),
        F.transform(
            expected, lambda name: F.array_position("headers", name).cast("int") - 1
        ).alias("positions"),
    )


def skipped_files(layouts: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded, with the reason for each."""
    return layouts.filter(F.col("status") != OK).selectExpr(
        *FILE_KEY, "status AS reason", "missing_columns"
    )


def parse_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the records of valid files. Accepted records have ``values``, the entity's columns as strings in
    canonical order. Rejected records have a ``reason`` and the original ``csv_text`` instead.
    """
    valid_layouts = layouts.filter(F.col("status") == OK).select(
        *FILE_KEY, "n_fields", "positions"
    )
    records = lookup_join(
        lines.filter("line_no > 0 AND csv_text != ''"),
        valid_layouts,
        FILE_KEY,
        "inner",
        spread_by="line_no",
    )
    text, fields = F.col("csv_text"), F.col("fields")
    reason = F.when(fields.isNull(), "broken_quoting").when(
        F.size(fields) > F.col("n_fields"), "too_many_fields"
    )
    values = F.transform(
        F.transform("positions", lambda position: unquote(F.get(fields, position))),
        null_if_missing,
    )
    return records.withColumn(
        "fields", F.when(is_well_quoted(text), split_fields(text))
    ).select(
        *RECORD_KEY,
        F.when(reason.isNull(), values).alias("values"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), text).alias("csv_text"),
    )


def rejected_records(records: DataFrame) -> DataFrame:
    return records.filter("reason IS NOT NULL").drop("values")


def entity_rows(records: DataFrame, entity: Entity) -> DataFrame:
    """Return an entity's accepted records as typed columns, with ``delivery_id`` and ``line_no`` for lineage."""
    columns = (
        typed_value(F.col("values")[i], field)
        for i, field in enumerate(entity.source_fields)
    )
    accepted = records.filter(
        (F.col("entity") == entity.name) & F.col("reason").isNull()
    )
    return accepted.select("delivery_id", "line_no", *columns)


def explode_record_values(records: DataFrame) -> DataFrame:
    """Return one row per accepted record and canonical column, with its source value as a string."""
    column_names = _lookup_by_entity(
        lambda entity: F.lit([field.name for field in entity.source_fields])
    )
    exploded = records.select(
        *RECORD_KEY, F.posexplode("values").alias("position", "value")
    )
    return exploded.select(
        *RECORD_KEY, column_names[F.col("position")].alias("column_name"), "value"
    )


def _lookup_by_entity(literal_fn: Callable[[Entity], Column]) -> Column:
    """Look up a literal by the row's ``entity``, returning null for an unknown entity."""
    keys_and_values = (
        expr for entity in ENTITIES for expr in (F.lit(entity.name), literal_fn(entity))
    )
    return F.create_map(*keys_and_values)[F.col("entity")]
