"""Tests for ledger cleanup against worked examples and a stack-based reference. All rows are synthetic."""

import random
from collections import defaultdict
from datetime import date, timedelta

from almoner.jobs.cleanup.ledger import classify_opportunities
from tests.support import make_dataframe, rows

SHORT = "a" * 15
SHARED = "b" * 15
ALSO_AN_ID = "c" * 15
ACCOUNT_IDS = [
    f"{SHORT}AAA",
    f"{SHARED}AAA",
    f"{SHARED}BBB",
    ALSO_AN_ID,
    f"{ALSO_AN_ID}AAA",
    "x",
    "y",
]


def validate_opportunities(spark, records: list[tuple]):
    opportunities = make_dataframe(
        spark,
        "opportunities",
        [(row_no, *record) for row_no, record in enumerate(records)],
    )
    return classify_opportunities(
        opportunities,
        make_dataframe(spark, "accounts", [(account,) for account in ACCOUNT_IDS]),
    )


def test_short_id_is_repaired_only_when_unambiguous(spark):
    raw_ids = [SHORT, SHARED, ALSO_AN_ID, SHORT.upper(), SHORT[:14], f"{SHORT}A", None]
    result = validate_opportunities(
        spark, [(raw_id, "5", "2024-01-01", "100") for raw_id in raw_ids]
    )
    assert rows(result.select("row_no", "account_id", "status")) == [
        (0, f"{SHORT}AAA", "kept"),
        (1, SHARED, "no_account"),
        (2, ALSO_AN_ID, "kept"),
        *((row_no, raw_ids[row_no], "no_account") for row_no in range(3, 7)),
    ]


def test_first_matching_rule_determines_status(spark):
    cases = [
        ((None, "0", "2024-01-01", "50%"), "unusable", None),
        (("x", "5", "soon", "100"), "unusable", None),
        (("nobody", "5", "2024-01-01", "50%"), "no_account", None),
        ((SHORT, "5", "2024-01-01", "50%"), "open", None),
        ((f"{SHORT}AAA", "Currency(5, 00)", "1/1/2024", "100%"), "reversed", 7),
        ((SHORT, "5", "2024-01-01", "100"), "duplicate", 4),
        ((SHORT, "-5", "2023-12-31", "100"), "kept", None),
        ((SHORT, "-5", "2024-01-01", "100"), "reversed", 4),
        ((SHORT, "-5", "2024-01-02", "100"), "kept", None),
        (("x", "-5", "2024-01-02", "100"), "kept", None),
    ]
    result = validate_opportunities(spark, [record for record, *_ in cases]).select(
        "row_no", "status", "related_row_no"
    )
    assert rows(result) == [
        (row_no, *expected) for row_no, (_, *expected) in enumerate(cases)
    ]


def test_refunds_reverse_gifts_in_lifo_order(spark, small_or_large):
    rng = random.Random(5)
    payments = [
        (
            rng.choice("xxxy"),
            rng.choice([5, 5, -5, -5, 7, -7, -7]),
            date(2024, 1, 1) + timedelta(rng.randrange(400)),
        )
        for _ in range(1500)
    ]
    payments += [payments[0]] * 800
    first_row_nos = {
        payment: row_no for row_no, payment in reversed(list(enumerate(payments)))
    }
    expected = {
        row_no: ("duplicate", first_row_nos[payment])
        for row_no, payment in enumerate(payments)
    }
    unmatched_gifts = defaultdict(list)
    for (account, amount, _), row_no in sorted(
        first_row_nos.items(), key=lambda item: (item[0][2], -item[0][1])
    ):
        expected[row_no] = ("kept", None)
        if amount > 0:
            unmatched_gifts[account, amount].append(row_no)
        elif unmatched_gifts[account, -amount]:
            gift_row_no = unmatched_gifts[account, -amount].pop()
            expected |= {
                row_no: ("reversed", gift_row_no),
                gift_row_no: ("reversed", row_no),
            }

    result = validate_opportunities(
        spark,
        [(account, str(amount), str(day), "100%") for account, amount, day in payments],
    )
    assert {
        row[0]: row[1:]
        for row in rows(result.select("row_no", "status", "related_row_no"))
    } == expected
    assert rows(
        result.filter("status = 'reversed'").groupBy("account_id").sum("amount")
    ) == [("x", 0), ("y", 0)]
