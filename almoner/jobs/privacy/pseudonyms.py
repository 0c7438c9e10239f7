"""Replace account and contact IDs with keyed pseudonyms, and drop the columns that the report does not read.

Gifts, dates, gender and city are unchanged, so the output is pseudonymised, not anonymised.
"""

import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.csv_text import null_if_missing
from almoner.jobs.concurrency import run_concurrently
from almoner.plans.donors.personas import donor_personas
from almoner.plans.gifts.ledger import parse_ledger
from almoner.sources.entities import ENTITIES, OPPORTUNITIES, ROW_NO, Entity
from almoner.sources.extracts import ExtractText, write_extract
from almoner.sources.locations import Location
from almoner.sources.scratch import materialize

MIN_SECRET_BYTES = 16

_PERSONAL_ID_COLUMNS = ("account_id", "contact_id")
_PSEUDONYM_DIGITS = 32
# SHA-256 block size and the HMAC inner and outer padding bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def pseudonym(identifier: Column, secret: bytes) -> Column:
    """Return ``p`` followed by the first 128 bits of the ID's HMAC-SHA256, in hex.

    The pseudonym cannot be recomputed or reversed without the secret. The prefix stops spreadsheets from parsing it
    as a number. The secret is embedded in the query plan, so Spark event logs are as sensitive as the secret itself.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise ValueError(
            f"A secret needs at least {MIN_SECRET_BYTES} bytes, or it could be guessed."
        )
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    ).ljust(_BLOCK_BYTES, b"\0")

    def hash_with_key(pad: int, message: Column) -> Column:
        return F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key)), message), 256)

    digest = hash_with_key(
        _OUTER_PAD, F.unhex(hash_with_key(_INNER_PAD, identifier.cast("binary")))
    )
    return F.concat(F.lit("p"), F.substring(digest, 1, _PSEUDONYM_DIGITS))


def pseudonymised(df: DataFrame, entity: Entity, secret: bytes) -> DataFrame:
    """Select the row index and the report's input columns, and pseudonymise the IDs. Missing IDs become null."""
    projected = df.select(
        *(
            field.name
            for field in entity.fields
            if field.source_header or field is ROW_NO
        )
    )
    id_columns = (field.name for field in entity.pick(*_PERSONAL_ID_COLUMNS))
    return projected.withColumns(
        {name: pseudonym(null_if_missing(name), secret) for name in id_columns}
    )


def write_pseudonymised_extracts(
    tables: Mapping[Entity, DataFrame], folder: Location, secret: bytes
) -> None:
    """Pseudonymise each table and write it to ``<name>.csv``, overwriting earlier output. Requires no shuffle."""

    def write(entity: Entity) -> None:
        write_extract(
            pseudonymised(tables[entity], entity, secret),
            entity,
            folder / f"{entity.name}.csv",
        )

    run_concurrently(folder.spark, write, tables)


def build_pseudonym_register(folder: Location, as_of_year: int) -> DataFrame:
    """List each pseudonym in ``folder`` with its row count per extract, and ``amount_total`` and ``persona`` if any."""
    entities_with_ids = [
        entity for entity in ENTITIES if entity.pick(*_PERSONAL_ID_COLUMNS)
    ]

    def read(entity: Entity) -> DataFrame:
        fields = entity.pick(*_PERSONAL_ID_COLUMNS, "amount", "close_date")
        return ExtractText(folder / f"{entity.name}.csv", fields).store(materialize)

    extracts = dict(
        zip(entities_with_ids, run_concurrently(folder.spark, read, entities_with_ids))
    )
    occurrences = (
        df.select(df[0].alias("pseudonym"), F.lit(entity.name).alias("extract"))
        for entity, df in extracts.items()
    )
    counts = (
        F.count_if(F.col("extract") == entity.name).alias(f"n_{entity.name}")
        for entity in entities_with_ids
    )
    register = (
        reduce(DataFrame.union, occurrences).dropna().groupBy("pseudonym").agg(*counts)
    )
    personas = donor_personas(parse_ledger(extracts[OPPORTUNITIES]), as_of_year)
    return register.join(
        personas.selectExpr("account_id AS pseudonym", "amount_total", "persona"),
        "pseudonym",
        "left",
    )
