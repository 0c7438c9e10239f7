"""Tests that each CLI command runs its job and produces the expected output. All input files are synthetic."""

import shutil

import pytest

from almoner.catalog import QUERIES
from almoner.cli import main
from almoner.jobs.cleanup.ledger import read_statuses
from almoner.jobs.cleanup.sql import GIFT_LEDGER_CLEANUP
from almoner.jobs.incremental.sql import CONTACT_UPSERT
from almoner.jobs.ingest.warehouse import Warehouse
from almoner.plans.donors.history import read_history
from almoner.plans.donors.sql import DONOR_PROFILE
from almoner.streaming.sql import CHURCH_GIVING
from tests.support import assert_same, rows, run_sql


def run(command: str) -> int:
    return main(command.split())


def test_list_describes_every_query(capsys):
    assert run("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES) and all(
        line.endswith(".") for line in lines
    )


def test_report_status_and_convert_identify_malformed_extract(folder, capsys):
    (folder / "accounts.csv").write_text(
        "Id,RecordTypeId,First_Gift_Year__c,npo02__LastCloseDate__c\n"
    )
    (folder / "opportunities.csv").write_text(
        "AccountId,Amount,CloseDate,Probability\na1,1,250.00,3/9/2024,100%\n"
    )
    expected_exit_codes = {
        f"report {folder.path} {folder.path}/out --only church": 1,
        f"status {folder.path}/out": 0,
        f"convert {folder.path} --tables {folder.path}/tables": 1,
    }
    for command, exit_code in expected_exit_codes.items():
        assert run(command) == exit_code and "opportunities.csv is damaged" in "".join(
            capsys.readouterr()
        )


def test_clean_ledger(small_dir, folder):
    assert run(f"clean-ledger --tables {small_dir} --store {folder.path}") == 0
    assert_same(read_statuses(folder), run_sql(GIFT_LEDGER_CLEANUP, small_dir))


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("merge-gifts --batch-id week-1", DONOR_PROFILE),
        ("update-contacts", CONTACT_UPSERT),
    ],
    ids=["merge-gifts", "update-contacts"],
)
def test_incremental_commands_are_idempotent(
    spark, small_dir, tmp_path, command, expected
):
    command = f"{command} --tables {small_dir} --store {tmp_path}/store"
    assert run(command) == run(f"{command} --output {tmp_path}/out") == 0
    assert_same(spark.read.parquet(f"{tmp_path}/out"), run_sql(expected, small_dir))


def test_converted_extracts_can_be_queried(spark, folder):
    (folder / "opportunities.csv").write_text(
        "Amount,AccountId,CloseDate,Probability\n5,a1,3/9/2024,100\n6,a1,,\n"
    )
    assert run(f"convert {folder.path} --tables {folder.path}/tables") == 0
    assert rows(QUERIES["parse_amounts"](spark, f"{folder.path}/tables")) == [
        (0, 5),
        (1, 6),
    ]


def test_ingest(small_dir, folder):
    assert run(f"ingest --tables {small_dir} --store {folder.path}") == 0
    assert not Warehouse(folder).read("contacts").isEmpty()


def test_backfill_personas(small_dir, folder):
    assert (
        run(f"backfill-personas 2021 2022 --tables {small_dir} --store {folder.path}")
        == 0
    )
    assert rows(read_history(folder).select("as_of_year").distinct()) == [
        (2021,),
        (2022,),
    ]


def test_stream(spark, small_dir, tmp_path):
    (tmp_path / "opportunities.parquet").mkdir()
    shutil.copy(
        f"{small_dir}/opportunities.parquet", tmp_path / "opportunities.parquet"
    )
    shutil.copy(f"{small_dir}/accounts.parquet", tmp_path)
    assert (
        run(
            f"stream church-giving --tables {tmp_path} --store {tmp_path}/job --output {tmp_path}/out"
        )
        == 0
    )
    assert_same(
        spark.read.parquet(f"{tmp_path}/out"), run_sql(CHURCH_GIVING, small_dir)
    )
