"""DuckDB reference queries for the final results of the streaming jobs, over views named after the input tables."""

from almoner.plans.campaigns.sql import OPENED_IN_WEEK_BEFORE
from almoner.plans.churches.sql import CLOSED_GIFTS, SEGMENT_SUMS
from almoner.plans.gifts.sql import GIFTS

CAMPAIGN_DAILY_ACTIVITY = """
SELECT campaign_id, activity_at::DATE AS day, count(*) AS n_events, count(*) FILTER (activity = 'Opened') AS opens,
    count(*) FILTER (activity = 'Clicked') AS clicks, count(*) FILTER (activity = 'Unsubscribed') AS unsubscribes
FROM (SELECT DISTINCT campaign_id, contact_id, activity, activity_at FROM email_events)
WHERE campaign_id IS NOT NULL AND activity_at IS NOT NULL GROUP BY ALL"""

TRAILING_OPENS = """
SELECT campaign_id, activity_at::DATE + later::INT AS day, count(*) AS opens_7d, avg(total_gifts) AS avg_gifts_7d
FROM email_events LEFT JOIN contacts USING (contact_id), range(8) days(later)
WHERE activity = 'Opened' AND campaign_id IS NOT NULL AND activity_at IS NOT NULL GROUP BY ALL"""

CONTACT_SESSIONS = """
WITH reading AS (
    SELECT *, coalesce(activity_at > lag(activity_at) OVER own + INTERVAL 30 MINUTE, true) AS begins
    FROM email_events
    WHERE activity IN ('Opened', 'Clicked') AND contact_id IS NOT NULL AND activity_at IS NOT NULL
    WINDOW own AS (PARTITION BY contact_id ORDER BY activity_at)
)
SELECT contact_id, min(activity_at) AS started_at, max(activity_at) AS ended_at,
    count(*) FILTER (activity = 'Opened') AS opens, count(*) FILTER (activity = 'Clicked') AS clicks
FROM (SELECT *, count_if(begins) OVER (PARTITION BY contact_id ORDER BY activity_at) AS session_no FROM reading)
GROUP BY contact_id, session_no"""

SUPPRESSION_LIST = """
SELECT *, (
    SELECT count(DISTINCT campaign_id) FROM email_events e
    WHERE e.contact_id = listed.contact_id AND activity = 'Sent' AND activity_at > unsubscribed_at
) AS sends_after
FROM (
    SELECT contact_id, min(activity_at) AS unsubscribed_at FROM email_events
    WHERE activity = 'Unsubscribed' AND contact_id IS NOT NULL GROUP BY contact_id
) listed"""

CHURCH_GIVING = f"SELECT year, month, count(*) AS n_gifts, {SEGMENT_SUMS} FROM ({CLOSED_GIFTS}) GROUP BY ALL"

GIFTS_AFTER_OPENS = f"""
SELECT DISTINCT row_no, campaign_id, account_id, close_date, amount
FROM ({GIFTS}) JOIN email_events ON {OPENED_IN_WEEK_BEFORE} WHERE closed"""
