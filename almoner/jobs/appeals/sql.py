"""DuckDB SQL for the send list as of 2024. Expects views named after the source tables."""

import string

from almoner.plans.donors.sql import ASSIGN_PERSONAS

APPEAL_SEND_LIST = f"""
WITH person AS (
    SELECT contact_id, total_gifts, deceased, coalesce(persona, 'none') AS persona,
        if(contains(email, '@'), translate(trim(email, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
            NULL) AS address,
        email_opt_out IS TRUE OR EXISTS (
            FROM email_events e WHERE e.contact_id = c.contact_id AND activity IN ('Unsubscribed', 'Spam Complaint')
        ) AS opted_out,
        EXISTS (
            FROM email_events e WHERE e.contact_id = c.contact_id AND activity = 'Bounced' AND bounce_reason ^@ 'Hard'
        ) AS bounced
    FROM contacts c LEFT JOIN ({ASSIGN_PERSONAS}) ON account_id = contact_id
),
judged AS (
    SELECT *, CASE WHEN deceased THEN 'deceased' WHEN opted_out THEN 'opted_out' WHEN bounced THEN 'bounced'
        WHEN address IS NULL THEN 'no_address'
        WHEN bool_or(opted_out OR bounced) OVER (PARTITION BY address) THEN 'blocked_address' END AS reason
    FROM person
)
SELECT contact_id, address, persona, coalesce(reason, if(row_number() OVER rivals = 1, 'send', 'duplicate')) AS status
FROM judged WINDOW rivals AS (PARTITION BY address, reason ORDER BY total_gifts DESC NULLS LAST, contact_id)"""
