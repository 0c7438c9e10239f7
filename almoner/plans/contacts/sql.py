"""DuckDB SQL for the contact queries, as of 2024. Expects views named after the source tables."""

import string

from almoner.plans.donors.sql import ASSIGN_PERSONAS
from almoner.plans.gifts.sql import GIFTS

CONTACT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE holder AS (
    SELECT contact_id, translate(trim(text, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS address
    FROM (SELECT contact_id, unnest([email, alternate_email]) AS text FROM contacts) WHERE contains(text, '@')
),
link AS (SELECT DISTINCT a.address AS here, b.address AS there FROM holder a JOIN holder b USING (contact_id)),
reached(address, origin) AS (
    SELECT address, min(contact_id) FROM holder GROUP BY address
    UNION SELECT there, origin FROM reached JOIN link ON here = address
),
member AS (
    SELECT contact_id, total_gifts, coalesce(min(origin), contact_id) AS cluster_id
    FROM contacts LEFT JOIN holder USING (contact_id) LEFT JOIN reached USING (address)
    GROUP BY contact_id, total_gifts
)
SELECT contact_id, cluster_id, count(*) OVER same AS cluster_size,
    coalesce(sum(total_gifts) OVER same, 0)::DECIMAL(28,2) AS cluster_gifts
FROM member WINDOW same AS (PARTITION BY cluster_id)"""

WIN_BACK_LIST = f"""
SELECT account_id, persona, email, prev_year_amount,
    (SELECT max(activity_at) FROM email_events e WHERE e.contact_id = account_id AND activity = 'Opened')
        AS last_open_at
FROM ({ASSIGN_PERSONAS})
JOIN (
    SELECT account_id, (sum(amount) FILTER (year = 2023))::DECIMAL(28,2) AS prev_year_amount
    FROM ({GIFTS}) GROUP BY account_id HAVING max(year) = 2023
) USING (account_id)
JOIN contacts ON contact_id = account_id
WHERE email_opt_out IS NOT TRUE AND deceased IS NOT TRUE
    AND NOT EXISTS (FROM email_events e WHERE e.contact_id = account_id AND activity = 'Unsubscribed')"""
