"""Tests for pseudonymised extracts. All secrets are dummy test values."""

import hmac
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from almoner.jobs.privacy.pseudonyms import pseudonym, write_pseudonymised_extracts
from almoner.jobs.privacy.queries import pseudonymised_extracts
from almoner.jobs.privacy.sql import REGISTER_OF_REAL_IDS
from almoner.sources.entities import ENTITIES
from almoner.sources.locations import Location
from almoner.sources.tables import read_table
from tests.support import assert_same, make_dataframe, rows, run_sql

SECRET = b"made up for this test"
OTHER_SECRET = b"another made-up one, which is longer than a whole block of the hash"


def expected_pseudonym(identifier: str, secret: bytes = SECRET) -> str:
    return "p" + hmac.digest(secret, identifier.encode(), "sha256").hex()[:32]


@pytest.mark.parametrize("secret", [SECRET, OTHER_SECRET])
def test_pseudonym_matches_hmac_sha256(spark, secret):
    ids = ["a1", "A1", "a1 ", "é😀"]
    pseudonyms_df = make_dataframe(spark, "id string", zip(ids)).select(
        "id", pseudonym(F.col("id"), secret)
    )
    assert dict(rows(pseudonyms_df)) == {
        identifier: expected_pseudonym(identifier, secret) for identifier in ids
    }


def test_short_secret_is_rejected(spark):
    with pytest.raises(ValueError, match="at least 16 bytes"):
        pseudonym(F.col("id"), b"made up")


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_pseudonymisation_preserves_records_and_persona_per_id(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    original = run_sql(REGISTER_OF_REAL_IDS, data_dir)
    expected = original.set_column(
        0, "pseudonym", pa.array(map(expected_pseudonym, original["id"].to_pylist()))
    )
    assert_same(pseudonymised_extracts(spark, data_dir, secret=SECRET), expected)


@pytest.fixture(scope="module")
def handed_over(spark, small_dir, tmp_path_factory) -> Path:
    """Write the extracts twice, first with a different secret, and return the output directory."""
    output_dir = tmp_path_factory.mktemp("handed_over")
    tables = {entity: read_table(spark, small_dir, entity.name) for entity in ENTITIES}
    for secret in (OTHER_SECRET, SECRET):
        write_pseudonymised_extracts(tables, Location(spark, str(output_dir)), secret)
    return output_dir


def test_output_contains_no_pii_or_stale_pseudonyms(handed_over, small_dir):
    output_bytes = b"".join(
        file.read_bytes() for file in handed_over.rglob("*") if file.is_file()
    )
    tokens = set(re.findall(r"[\w@.]+", output_bytes.decode(errors="replace")))
    ids = {row[0] for row in rows(run_sql(REGISTER_OF_REAL_IDS, small_dir))}
    emails = {
        row[0]
        for row in rows(
            run_sql("SELECT email FROM contacts WHERE email LIKE '%@%'", small_dir)
        )
    }
    stale_pseudonyms = {
        expected_pseudonym(identifier, OTHER_SECRET) for identifier in ids
    }
    assert set(map(expected_pseudonym, ids)) <= tokens and SECRET not in output_bytes
    assert not tokens & {
        *ids,
        *emails,
        *stale_pseudonyms,
        "first_name",
        "last_name",
        "quality_note",
        "account_number",
    }
