"""Tests that incremental jobs produce the same tables when batches are replayed, resumed or out of order."""

from datetime import date, datetime

import pytest

from almoner.jobs.incremental.contacts import ContactStore
from almoner.jobs.incremental.profiles import ProfileStore
from almoner.jobs.incremental.sql import CONTACT_UPSERT
from almoner.jobs.ingest.warehouse import Warehouse
from almoner.plans.donors.history import backfill_history, read_history
from almoner.plans.donors.sql import DONOR_PROFILE
from almoner.plans.gifts.ledger import read_ledger
from almoner.sources.stored_table import StoredTable
from almoner.sources.tables import read_table, read_tables
from tests.support import assert_same, make_dataframe, rows, run_sql


@pytest.mark.usefixtures("small_or_large")
def test_merged_profiles_match_full_recompute(spark, awkward_dir, folder):
    opportunities = read_table(spark, awkward_dir, "opportunities")
    for batch_id in (2, 0, 2, 3, 9, 1):
        ProfileStore(folder, 2024).merge(
            batch_id, opportunities.filter(f"pmod(row_no, 4) = {batch_id}")
        )
    assert_same(
        ProfileStore(folder, 2024).profiles(), run_sql(DONOR_PROFILE, awkward_dir)
    )


def test_contact_upserts_are_order_independent_and_idempotent(
    spark, awkward_dir, folder
):
    contacts, updates = read_tables(spark, awkward_dir, "contacts", "contact_updates")
    ContactStore(folder).apply("late ones first", updates.filter("update_no > 5000"))
    resumed_store = ContactStore(folder)
    resumed_store.start_from(contacts)
    resumed_store.apply_in_batches(updates, n_batches=2)
    assert_same(resumed_store.contacts(), run_sql(CONTACT_UPSERT, awkward_dir))


def test_stale_update_does_not_restore_deleted_contact(spark, folder):
    store = ContactStore(folder)
    store.apply(
        1,
        make_dataframe(
            spark, "contact_updates", [(1, "p", datetime(2025, 1, 9), True)]
        ),
    )
    store.apply(
        2,
        make_dataframe(
            spark, "contact_updates", [(2, "p", datetime(2025, 1, 8), False, "Male")]
        ),
    )
    assert store.contacts().isEmpty()
    store.apply(
        3,
        make_dataframe(
            spark, "contact_updates", [(3, "p", datetime(2025, 1, 9), False, "Female")]
        ),
    )
    assert store.contacts().first().gender == "Female"


def test_backlog_is_reprocessed_when_new_update_arrives_within_its_range(spark, folder):
    for update_nos in ((1, 9), (1, 5, 9)):
        updates = make_dataframe(
            spark,
            "contact_updates",
            [(n, f"p{n}", datetime(2025, 1, 9), False) for n in update_nos],
        )
        ContactStore(folder).apply_in_batches(updates, n_batches=1)
    assert rows(ContactStore(folder).contacts().select("contact_id")) == [
        ("p1",),
        ("p5",),
        ("p9",),
    ]


def test_backfill_overwrites_only_requested_years(spark, awkward_dir, folder):
    ledger = read_ledger(spark, awkward_dir)
    backfill_history(ledger, [2022, 2023, 2024], folder)
    before = rows(read_history(folder))
    backfill_history(
        ledger.filter("account_id = 'catch-all' AND year = 2024"), [2023, 2024], folder
    )
    after = rows(read_history(folder))
    assert after[:-1] == [row for row in before if row[0] == 2022]
    assert after[-1][:2] == (2024, "catch-all")


def test_ingest_casts_columns_and_quarantines_invalid_input(spark, awkward_dir, folder):
    warehouse = Warehouse(folder)
    warehouse.load(read_table(spark, awkward_dir, "extract_lines"))
    assert rows(warehouse.read("accounts"))[:3] == [
        (1, 1, "a1", 'Church, "Old"', "2019.0", date(2024, 3, 9)),
        (1, 2, "a2", "two\nlines", " NA", None),
        (1, 3, None, None, None, None),
    ]
    assert rows(warehouse.read("campaigns")) == [
        (1, 1, "c1", "Appeal", 120, None, None, None)
    ]
    assert dict(
        rows(warehouse.read("rejected_records").select("line_no", "reason"))
    ) == {
        4: "too_many_fields",
        5: "broken_quoting",
        6: "broken_quoting",
        10: "broken_quoting",
    }
    assert rows(warehouse.read("skipped_files"))[:3] == [
        (1, "readme", "unknown_entity", None),
        (2, "accounts", "missing_columns", "First_Gift_Year__c, RecordTypeId"),
        (2, "campaigns", "unreadable", None),
    ]


def test_retry_completes_interrupted_load_and_ingests_corrected_file(
    spark, folder, monkeypatch
):
    def make_extract_lines(second_header: str):
        header = "AccountId,Amount,CloseDate,Probability"
        record = "a1,25,2024-01-01,100"
        lines = [
            (1, 0, header),
            (1, 1, record),
            (1, 2, record),
            (2, 0, second_header),
            (2, 1, record),
        ]
        return make_dataframe(
            spark,
            "extract_lines",
            [(delivery_no, "opportunities", *line) for delivery_no, *line in lines],
        )

    def raise_os_error(*_):
        raise OSError("made to fail")

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="made to fail"):
        patcher.setattr(StoredTable, "read_batch", raise_os_error)
        Warehouse(folder).load(make_extract_lines("AccountId"))

    warehouse = Warehouse(folder)
    warehouse.load(make_extract_lines("AccountId,Amount,CloseDate,Probability"))
    assert [row[:2] for row in rows(warehouse.read("opportunities"))] == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    assert warehouse.read("skipped_files").isEmpty()
