"""Small input tables that cover all known data quality issues in the exports, plus additional edge cases.

All data is synthetic, including the IDs, email addresses and corrupted text. Keys are deliberately skewed: one
account, one contact, one campaign and one email address each appear in about a third of the referencing rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

HOT_ID = "catch-all"
COMPOSED = "é"
DECOMPOSED = "e\N{COMBINING ACUTE ACCENT}"
IDS = [HOT_ID, "", " ", "a", "A", "a ", COMPOSED, DECOMPOSED, "～", "😀" * 16, 'x,"y"']
IDS += [f"id{i:016d}" for i in range(70)]

AMOUNTS = [
    None,
    "",
    "0",
    "0.00",
    "-40",
    "25",
    "25",
    "25.00",
    "100",
    " 7.5\t",
    "1.005",
    "-1.005",
    ".5",
    "5.",
    "+3",
    "1e3",
    "-1.5E+02",
    "1e30",
    "Currency(11, 12)",
    "Currency(-3, 5)",
    "USD 20.00",
    "1\N{NBSP}250,00",
    "1,234",
    "1,234.50",
    "$5",
    "(7)",
    "NaN",
    "Infinity",
    "in kind",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "1.2.3",
    "--1",
    "99999999999999999",
]
DATES = [
    None,
    "",
    "TBD",
    "2024",
    "2023-02-30",
    "13/1/2024",
    "2024-3-9",
    "2024-03-09x",
    "1/2/2024 10:00",
    "\t2024-01-01",
    "1677-12-31",
    "2262-01-01",
    "0000-01-01",
    "1970-01-01",
    "2025-06-01",
    " 2024-02-29 ",
    "2024-03-10T02:30:00Z",
    "2023-12-31 23:59:59\n-11:00",
]
PROBABILITIES = ["100%", "100"] * 8
PROBABILITIES += [
    None,
    "",
    "100.0",
    " 100",
    "1e2",
    "100 %",
    "Won",
    "50%",
    "0",
    "99.9",
    "-5",
    "150",
]
RECORD_TYPES = [
    None,
    "",
    "Household Account",
    "Household Account",
    "Church",
    " TEMPLE\t",
    "\N{NBSP}religious institution",
    "Religious  Institution",
    "Church Group",
]
YEARS = [
    None,
    "",
    "2019",
    "2019",
    "2021",
    "2019.0",
    " 2015.7 ",
    "2.02e3",
    "2024",
    "unknown",
    "FY19",
    "2,019",
    "10000",
    "-1",
]
STATES = [None, "", "Ohio", "ohio", "Ohio "]
CITIES = [None, COMPOSED, DECOMPOSED]
ACTIVITIES = [
    *["Sent", "Opened"] * 12,
    *["Clicked"] * 5,
    "Bounced",
    "opened",
    "Opened ",
    "",
    None,
]
NOTES = [
    None,
    "",
    "NA",
    " NA",
    "null",
    'says "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf\r",
    " x ",
    "#1",
    "é" * 20000,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    campaigns = _campaigns(rng)
    return {
        "accounts": [
            (
                key,
                rng.choice(RECORD_TYPES),
                "2010" if key == HOT_ID else rng.choice(YEARS),
                _random_date(rng),
                "007",
            )
            for key in IDS[:-6]
        ],
        "opportunities": _generate_opportunities(rng),
        "addresses": [
            (i, _random_person_id(rng), rng.choice(STATES), rng.choice(CITIES))
            for i in range(150)
        ],
        "campaigns": campaigns,
        "contacts": _contacts(rng),
        "email_events": _generate_email_events(rng, campaigns),
        "contact_updates": [
            (
                i * i - 50,
                _random_person_id(rng) or "new",
                datetime(2025, 1, rng.randint(1, 3)),
                rng.random() < 0.3,
                rng.choice([None, "Male"]),
                _random_date(rng),
                _random_amount(rng),
            )
            for i in range(150)
        ],
        "extract_lines": [
            (delivery, entity, line_no, text)
            for (delivery, entity), lines in _FILES.items()
            for line_no, text in lines.items()
        ],
    }


def _random_person_id(rng: random.Random) -> str | None:
    return HOT_ID if rng.random() < 1 / 3 else rng.choice([None, *IDS])


def _random_date(rng: random.Random) -> date | None:
    return (
        None
        if rng.random() < 0.2
        else date(2024, 3, 1) + timedelta(days=rng.randrange(25))
    )


def _random_amount(rng: random.Random) -> Decimal | None:
    return rng.choice(
        [
            None,
            Decimal(0),
            Decimal("-5.50"),
            *(Decimal(rng.randrange(10**6)) / 100 for _ in range(5)),
        ]
    )


def _generate_opportunities(rng: random.Random) -> list[tuple]:
    records = []
    for _ in range(1500):
        account_id = _random_person_id(rng)
        last_year = 2024 - (IDS.index(account_id) % 6 if account_id in IDS else 0)
        day = date(
            last_year - rng.choice([0, 0, 1, 3]),
            rng.choice([3, 3, 3, 7]),
            rng.randint(1, 28),
        )
        use_edge_case_date = last_year == 2024 and rng.random() < 0.2
        raw_date = rng.choice(
            DATES
            if use_edge_case_date
            else [day.isoformat(), f"{day.month}/{day.day}/{day.year}"]
        )
        amount = (
            rng.choice(AMOUNTS)
            if rng.random() < 0.6
            else f"{rng.randrange(50000) / 100}"
        )
        records.append((account_id, amount, raw_date, rng.choice(PROBABILITIES)))
    records += records[:30]
    months = [month for month in range(1, 13) if month != 5]
    records += [
        ("monthly", "5", f"{month}/1/{year}", "100")
        for year in (2023, 2024)
        for month in months
    ]
    records += [
        ("undated", "10", None, "100"),
        ("unreadable", "n/a", "2024-01-01", "100"),
        ("refunded", "10", "2023-01-01", "100"),
        ("refunded", "-10", "2023-01-02", "100"),
        ("dated only by a zero", "10", None, "100"),
        ("dated only by a zero", "0", "2020-01-01", "100"),
        (HOT_ID, "2500000000", "2022-07-04", "100"),
    ]
    return [(3 * i - 7, *record) for i, record in enumerate(records)]


def _campaigns(rng: random.Random) -> list[tuple]:
    def random_count() -> int | None:
        return rng.choice([None, 0, -10, 10, 50, 90, 90, 12345])

    keys = [(f"c{i}", f'Appeal, "{i % 11}"') for i in range(13)]
    keys += [
        *[keys[0]] * 4,
        ("c1", "Renamed"),
        (None, "No id"),
        ("c2", None),
        ("", ""),
        ("😀", "é"),
        ("～", "é"),
    ]
    records = [
        (
            *key,
            *(random_count() for _ in range(5)),
            None,
            "Subject",
            rng.choice([None, "", "pantry;news", "gardens"]),
        )
        for key in keys
    ]
    return records + records[3:5]


def _contacts(rng: random.Random) -> list[tuple]:
    def generate_emails(i: int) -> tuple[str | None, str | None]:
        if i % 3 == 0:
            return rng.choice(["desk@example.org", " DESK@example.org "]), None
        if i % 3 == 1:
            return f"link{i}@example.org", f"LINK{i + 3}@example.org"
        return rng.choice([None, "", "no email", "É@example.org"]), rng.choice(
            [None, "no email", "é@example.org"]
        )

    genders = ["Male", "Male", "Female", "Female", "female", "Male ", "N/A", "", None]
    flags = [None, False, False, False, False, True]
    return [
        (
            key,
            rng.choice(genders),
            _random_date(rng),
            _random_amount(rng),
            "First",
            "Last",
            *generate_emails(i),
            rng.choice(flags),
            rng.choice(flags),
            NOTES[i % len(NOTES)],
        )
        for i, key in enumerate(IDS[:-12] + IDS[-3:])
    ]


def _generate_email_events(rng: random.Random, campaigns: list[tuple]) -> list[tuple]:
    campaign_keys = [row[:2] for row in campaigns] + [
        ("c3", "Other name"),
        ("unknown", None),
        (None, None),
    ]
    events = []
    for _ in range(2000):
        # 15-minute steps produce tied timestamps and gaps of exactly 30 minutes, including across the DST transition.
        day = datetime(2024, rng.choice([3, 3, 3, 7]), rng.randint(5, 15))
        activity_at = day + timedelta(
            minutes=15 * rng.randrange(20), microseconds=rng.choice([0, 0, 0, 1])
        )
        activity = "Unsubscribed" if rng.random() < 0.02 else rng.choice(ACTIVITIES)
        campaign_key = (
            campaign_keys[0] if rng.random() < 1 / 3 else rng.choice(campaign_keys)
        )
        events.append(
            (
                *campaign_key,
                _random_person_id(rng),
                activity,
                None if rng.random() < 0.05 else activity_at,
            )
        )
    return [*events, *events[:100], ("c4", None, "never timed", "Unsubscribed", None)]


_GIFT_HEADER = "AccountId,Amount,CloseDate,Probability"
_FILES = {
    (1, "accounts"): {
        0: '\N{BOM},"ID",Account Record Type,recordtypeid,First_Gift_Year__c,npo02__LastCloseDate__c',
        1: '0,a1,"Church, ""Old""",ignored,2019.0,3/9/2024',
        2: '1,a2,"two\nlines",, NA,never',
        3: '2,"NA",""',
        4: "3,a4,b,c,d,e,one too many",
        5: '4,a5,"cut inside',
        6: '5,a"6',
        7: "",
        8: None,
        9: " ",
        10: "6,bare\nbreak",
        11: '7,"' + 'long ""text"", ' * 5000 + '"',
        -1: "8,before the header",
    },
    (1, "opportunities"): {
        0: _GIFT_HEADER,
        1: "a1,25,2024-01-01,100%",
        2: "a1,25,2024-01-01,100%",
        3: ",,,",
    },
    (1, "campaigns"): {
        0: "Name,wbsendit__Campaign_Id__c,wbsendit__Num_Opens__c,wbsendit__Num_Clicks__c,"
        "NUM_RECIPIENTS,NUM_UNSUBSCRIBED",
        1: "Appeal,c1,120.0,1.5,many,null",
    },
    (1, "readme"): {0: "Hello", 1: "there"},
    (2, "accounts"): {0: "Id,npo02__LastCloseDate__c", 1: "a1,2024-01-01"},
    (2, "opportunities"): {0: "AccountId, Amount,CloseDate", 1: "a1,1,2024-01-01"},
    (2, "addresses"): {
        0: "npsp__Household_Account__c,npsp__MailingState__c,npsp__MailingCity__c"
    },
    (2, "contacts"): {0: 'Id,"goldenapp__Gender__c', 1: "a1,Male"},
    (2, "campaigns"): {0: "\N{BOM}"},
    (2, "email_events"): {1: "no header"},
    (3, "readme"): {0: None},
    (4, "opportunities"): {0: _GIFT_HEADER + "\n", 1: "a1,1,2024-01-01,100"},
    (4, "Accounts"): {0: "Id"},
}
