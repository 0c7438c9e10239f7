"""DuckDB SQL equivalents of the data quality queries, as of 2024, over views named after the tables."""

from almoner.plans.campaigns.sql import ENRICH_EMAIL_EVENTS, EVENTS_WITH_PERSONAS
from almoner.plans.churches.sql import CLEAN_ACCOUNTS, CLOSED_GIFTS
from almoner.plans.donors.sql import ASSIGN_PERSONAS
from almoner.plans.gifts.sql import CLOSED_OPPORTUNITIES, GIFTS, LEDGER


def _duplicate_filter_sql(columns: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {columns}) > 1"


# Maps each issue to its source table and the clause that selects the affected rows.
_ISSUES = {
    "no_amount": (f"({LEDGER})", "WHERE amount IS NULL"),
    "no_date": (f"({LEDGER})", "WHERE close_date IS NULL"),
    "unknown_account": ("opportunities", "ANTI JOIN accounts USING (account_id)"),
    "repeated_gift": (
        "opportunities",
        _duplicate_filter_sql("account_id, amount, close_date, probability"),
    ),
    "no_first_gift_year": (
        "accounts",
        f"ANTI JOIN ({CLEAN_ACCOUNTS}) USING (account_id)",
    ),
    "no_place": ("addresses", "WHERE mailing_state IS NULL OR mailing_city IS NULL"),
    "repeated_campaign": (
        "campaigns",
        f"WHERE campaign_id || campaign_name IS NOT NULL {_duplicate_filter_sql('campaign_id, campaign_name')}",
    ),
    "unknown_campaign": ("email_events", "ANTI JOIN campaigns USING (campaign_id)"),
    "name_mismatch": (
        "email_events",
        "SEMI JOIN campaigns ids USING (campaign_id) ANTI JOIN campaigns USING (campaign_id, campaign_name)",
    ),
    "unknown_contact": ("email_events", "ANTI JOIN contacts USING (contact_id)"),
    "repeated_event": (
        "email_events",
        _duplicate_filter_sql("campaign_id, contact_id, activity, activity_at"),
    ),
}

EXTRACT_QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT '{issue}' AS issue, (SELECT count(*) FROM (SELECT 1 FROM {table} {clause})) AS n_bad,
    (SELECT count(*) FROM {table}) AS n_rows"""
    for issue, (table, clause) in _ISSUES.items()
)

DOUBLE_ENTERED_GIFTS = f"""
SELECT account_id, close_date, amount, min(row_no) AS first_row_no, max(row_no) AS last_row_no,
    count(*) AS n_entries, (sum(amount) - amount)::DECIMAL(28,2) AS excess
FROM ({GIFTS}) WHERE closed GROUP BY account_id, close_date, amount HAVING count(*) > 1"""

LAST_CLOSE_RECONCILIATION = f"""
SELECT account_id, last_close_date, ledger_date,
    CASE WHEN last_close_date IS NULL THEN 'not_recorded' WHEN ledger_date IS NULL THEN 'no_gift'
        WHEN last_close_date < ledger_date THEN 'behind' ELSE 'ahead' END AS finding
FROM accounts
LEFT JOIN (
    SELECT account_id, max(close_date) AS ledger_date FROM ({GIFTS}) WHERE closed AND year <= 2024 GROUP BY ALL
) USING (account_id)
WHERE last_close_date IS DISTINCT FROM ledger_date"""

# Maps each stage to its SQL relation and the Spark job's column count at that stage.
_STAGES = {
    "email_events": ("email_events", 8),
    "campaigns": ("campaigns", 10),
    "contacts": ("contacts", 11),
    "enrich_email_events": (f"({ENRICH_EMAIL_EVENTS})", 14),
    "assign_personas": (f"({ASSIGN_PERSONAS})", 5),
    "events_with_personas": (f"({EVENTS_WITH_PERSONAS})", 15),
    "opened_events": (f"({EVENTS_WITH_PERSONAS}) WHERE activity = 'Opened'", 15),
    "clean_accounts": (f"({CLEAN_ACCOUNTS})", 4),
    "closed_opportunities": (f"({CLOSED_OPPORTUNITIES})", 7),
    "matched_opportunities": (
        f"({CLOSED_OPPORTUNITIES}) JOIN ({CLEAN_ACCOUNTS}) USING (account_id)",
        8,
    ),
    "closed_gifts": (f"({CLOSED_GIFTS})", 8),
}

JOIN_AUDIT = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS n_rows, {n_cols} AS n_cols, count(*) = 0 AS is_empty FROM {relation}"
    for stage, (relation, n_cols) in _STAGES.items()
)

DISTINCT_VALUES = f"""
SELECT 'record_type' AS column_name, record_type AS value FROM accounts
UNION SELECT 'activity', activity FROM email_events
UNION SELECT 'year', year::VARCHAR FROM ({CLOSED_GIFTS})
UNION SELECT 'persona', persona FROM ({ASSIGN_PERSONAS})"""
