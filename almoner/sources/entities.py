"""Schemas and CSV header mappings for the six CRM entities, and the columns each analysis requires."""

import string
from dataclasses import dataclass

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def normalize_header(header: str) -> str:
    """Lowercase ASCII letters for case-insensitive header matching. Whitespace is not trimmed."""
    return header.translate(_ASCII_LOWER)


@dataclass(frozen=True)
class Field:
    """A column definition. Without a ``source_header``, the column is optional and its header defaults to ``name``."""

    name: str
    type: str = "string"
    source_header: str | None = None
    other_headers: tuple[str, ...] = ()

    @property
    def header(self) -> str:
        return self.name if self.source_header is None else self.source_header

    @property
    def accepted_headers(self) -> tuple[str, ...]:
        return tuple(
            normalize_header(header) for header in (self.header, *self.other_headers)
        )


@dataclass(frozen=True)
class Entity:
    """A CRM entity whose export file is named ``<name>.csv`` or matches ``export_pattern``."""

    name: str
    export_pattern: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def source_fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.source_header)

    def pick(self, *names: str) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.name in names)


# Extracts start with an unnamed index column, which is the only identifier for a gift or an address.
ROW_NO = Field("row_no", "bigint", other_headers=("",))

# File names and source headers are defined by the CRM's export format.
ACCOUNTS = Entity(
    "accounts",
    "*_account.csv",
    (
        Field("account_id", "string", "Id"),
        Field(
            "record_type",
            "string",
            "RecordTypeId",
            other_headers=("Account Record Type",),
        ),
        Field("first_gift_year", "string", "First_Gift_Year__c"),
        Field("last_close_date", "date", "npo02__LastCloseDate__c"),
        Field("account_number"),
    ),
)
OPPORTUNITIES = Entity(
    "opportunities",
    "*_opportunity.csv",
    (
        ROW_NO,
        Field("account_id", "string", "AccountId"),
        Field("amount", "string", "Amount"),
        Field("close_date", "string", "CloseDate"),
        Field("probability", "string", "Probability"),
    ),
)
ADDRESSES = Entity(
    "addresses",
    "*_address.csv",
    (
        ROW_NO,
        Field("account_id", "string", "npsp__Household_Account__c"),
        Field("mailing_state", "string", "npsp__MailingState__c"),
        Field("mailing_city", "string", "npsp__MailingCity__c"),
    ),
)
CAMPAIGNS = Entity(
    "campaigns",
    "campaign_monitor_extract.csv",
    (
        Field("campaign_id", "string", "wbsendit__Campaign_ID__c"),
        Field("campaign_name", "string", "Name"),
        Field("num_opens", "bigint", "wbsendit__Num_Opens__c"),
        Field("num_clicks", "bigint", "wbsendit__Num_Clicks__c"),
        Field("num_recipients", "bigint", "NUM_RECIPIENTS"),
        Field("num_unsubscribed", "bigint", "NUM_UNSUBSCRIBED"),
        Field("num_bounced", "bigint"),
        Field("sent_at", "timestamp_ntz", other_headers=("SENT_DATE",)),
        Field("subject"),
        Field("tags"),
    ),
)
CONTACTS = Entity(
    "contacts",
    "contact_extract.csv",
    (
        Field("contact_id", "string", "Id"),
        Field("gender", "string", "goldenapp__Gender__c"),
        Field("last_gift_date", "date", "npo02__LastCloseDate__c"),
        Field("total_gifts", "decimal(18,2)", "npo02__TotalOppAmount__c"),
        Field("first_name"),
        Field("last_name"),
        Field("email"),
        Field("alternate_email"),
        Field("email_opt_out", "boolean"),
        Field("deceased", "boolean"),
        Field("quality_note"),
    ),
)
EMAIL_EVENTS = Entity(
    "email_events",
    "email_tracking_extract.csv",
    (
        Field("campaign_id", "string", "wbsendit__Campaign_Id__c"),
        Field("campaign_name", "string", "Name"),
        Field("contact_id", "string", "wbsendit__Contact__c"),
        Field("activity", "string", "wbsendit__Activity__c"),
        Field("activity_at", "timestamp_ntz", other_headers=("ACTIVITY_DATE",)),
        Field("synced_at", "timestamp_ntz"),
        Field("url_clicked"),
        Field("bounce_reason"),
    ),
)

ENTITIES = (ACCOUNTS, OPPORTUNITIES, ADDRESSES, CAMPAIGNS, CONTACTS, EMAIL_EVENTS)

# Required columns for each analysis, by input entity.
REQUIRED_FIELDS: dict[str, dict[Entity, tuple[Field, ...]]] = {
    "persona": {
        ACCOUNTS: ACCOUNTS.pick("account_id", "last_close_date"),
        OPPORTUNITIES: OPPORTUNITIES.pick("account_id", "amount", "close_date"),
        ADDRESSES: ADDRESSES.source_fields,
    },
    "campaign": {
        CAMPAIGNS: CAMPAIGNS.source_fields,
        CONTACTS: CONTACTS.source_fields,
        EMAIL_EVENTS: EMAIL_EVENTS.source_fields,
    },
    "church": {
        ACCOUNTS: ACCOUNTS.pick("account_id", "record_type", "first_gift_year"),
        OPPORTUNITIES: OPPORTUNITIES.source_fields,
    },
}
