"""DuckDB SQL equivalent of the pseudonym register, keyed by real IDs. Expects views named after the input tables."""

from almoner.jobs.report.sql import over_extracts
from almoner.plans.donors.sql import ASSIGN_PERSONAS

_ID_COLUMNS = {
    "accounts": "account_id",
    "opportunities": "account_id",
    "addresses": "account_id",
    "contacts": "contact_id",
    "email_events": "contact_id",
}
_ID_OCCURRENCES_SQL = " UNION ALL ".join(
    f"SELECT {key} AS id, '{name}' AS kind FROM {name}"
    for name, key in _ID_COLUMNS.items()
)
_COUNT_COLUMNS_SQL = ", ".join(
    f"count(*) FILTER (kind = '{name}') AS n_{name}" for name in _ID_COLUMNS
)

REGISTER_OF_REAL_IDS = over_extracts(f"""
SELECT counts.*, amount_total, persona
FROM (SELECT id, {_COUNT_COLUMNS_SQL} FROM ({_ID_OCCURRENCES_SQL}) WHERE id IS NOT NULL GROUP BY id) counts
LEFT JOIN ({ASSIGN_PERSONAS}) ON account_id = id""")
