"""DuckDB SQL equivalents of the campaign queries, over views named after the tables. These queries use
row-level enriched events and self-joins, which the Spark plans avoid."""

from almoner.plans.donors.sql import ASSIGN_PERSONAS, half_even_div_sql
from almoner.plans.gifts.sql import GIFTS

ENRICH_EMAIL_EVENTS = """
SELECT e.campaign_id, e.campaign_name AS event_campaign_name, e.contact_id, activity, activity_at,
    if(activity = 'Unsubscribed', 'Unsubscribed', 'Others') AS activity_cat,
    c.campaign_name, num_opens, num_clicks, num_recipients, num_unsubscribed, gender, last_gift_date, total_gifts
FROM email_events e
LEFT JOIN campaigns c ON c.campaign_id = e.campaign_id AND c.campaign_name = e.campaign_name
LEFT JOIN contacts p ON p.contact_id = e.contact_id"""

_EVENTS = f"({ENRICH_EMAIL_EVENTS})"
_TOTAL_GIFTS_AGG = "coalesce(sum(total_gifts), 0)::DECIMAL(28,2) AS total_gifts"


def _top_k_sql(totals_sql: str, k: int, measure: str, per: str | None = None) -> str:
    rank_sql = f"row_number() OVER (PARTITION BY {per or 1} ORDER BY {measure} DESC, campaign_id NULLS LAST)::INT"
    columns = (
        f"{per}, {rank_sql} AS rank, * EXCLUDE ({per})"
        if per
        else f"{rank_sql} AS rank, *"
    )
    return f"SELECT {columns} FROM ({totals_sql}) QUALIFY rank <= {k}"


EVENTS_WITH_PERSONAS = f"""
SELECT e.*, persona FROM {_EVENTS} e LEFT JOIN ({ASSIGN_PERSONAS}) ON account_id = contact_id"""

TOP_CAMPAIGNS_BY_GIFTS = _top_k_sql(
    f"SELECT campaign_id, {_TOTAL_GIFTS_AGG} FROM {_EVENTS} WHERE campaign_id IS NOT NULL GROUP BY ALL",
    5,
    "total_gifts",
)

GIFTS_BY_OPENS_BIN = f"""
WITH event AS (FROM {_EVENTS} SEMI JOIN ({TOP_CAMPAIGNS_BY_GIFTS}) USING (campaign_id)),
extent AS (
    SELECT min(num_opens)::DECIMAL(30,4) AS low, max(num_opens)::DECIMAL(30,4) AS high,
        CASE WHEN low < high THEN 0 WHEN low = 0 THEN 0.001 ELSE abs(low) * 0.001 END AS pad
    FROM event HAVING count(num_opens) > 0
),
edge AS (
    SELECT b::INT AS bin, low - pad + (high - low + 2 * pad) * 0.1 * b AS hi,
        low - pad + (high - low + 2 * pad) * 0.1 * (b - 1) - if(b = 1, (high - low) * 0.001, 0) AS lo
    FROM extent, range(1, 11) bins(b)
)
SELECT campaign_id, bin, edge.lo::DOUBLE AS lo, edge.hi::DOUBLE AS hi,
    coalesce(sum(total_gifts) FILTER (num_opens > edge.lo AND num_opens <= edge.hi), 0)::DECIMAL(28,2)
        AS total_gifts
FROM event, edge GROUP BY ALL"""

GIFTS_BY_ACTIVITY = f"""
SELECT 'activity' AS breakdown, activity AS label, campaign_id, {_TOTAL_GIFTS_AGG} FROM {_EVENTS} GROUP BY ALL
UNION ALL SELECT 'activity_cat', activity_cat, campaign_id, {_TOTAL_GIFTS_AGG} FROM {_EVENTS} GROUP BY ALL"""

TOP_CAMPAIGNS_PER_ACTIVITY = _top_k_sql(
    f"SELECT activity, campaign_id, {_TOTAL_GIFTS_AGG} FROM {_EVENTS} WHERE activity IS NOT NULL GROUP BY ALL",
    5,
    "total_gifts",
    per="activity",
)

TOP_CAMPAIGNS_PER_CATEGORY = _top_k_sql(
    f"SELECT activity_cat, campaign_id, {_TOTAL_GIFTS_AGG} FROM {_EVENTS} GROUP BY ALL",
    5,
    "total_gifts",
    "activity_cat",
)

TOP_CAMPAIGNS_BY_COUNT = _top_k_sql(
    f"SELECT activity_cat, campaign_id, count(*) AS n FROM {_EVENTS} WHERE campaign_id IS NOT NULL GROUP BY ALL",
    5,
    "n",
    per="activity_cat",
)

TOP_OPENED_CAMPAIGNS = _top_k_sql(
    f"""SELECT campaign_id, count(*) AS opens FROM {_EVENTS}
    WHERE campaign_id IS NOT NULL AND activity = 'Opened' GROUP BY ALL""",
    10,
    "opens",
)

_COUNTS_AND_MEANS = ", ".join(
    f"count({name}) AS {name}_count, {half_even_div_sql(f'sum({name})', f'count({name})')}::BIGINT AS {name}_mean"
    for name in ("num_opens", "total_gifts", "num_clicks")
)

GENDER_ENGAGEMENT = f"""
SELECT gender, {_COUNTS_AND_MEANS} FROM {_EVENTS} WHERE gender IN ('Male', 'Female') GROUP BY gender"""

CAMPAIGN_PERFORMANCE = f"""
SELECT campaign_id, max(campaign_name) AS campaign_name, coalesce(sum(num_opens), 0)::BIGINT AS num_opens,
    coalesce(sum(num_clicks), 0)::BIGINT AS num_clicks,
    coalesce(sum(num_unsubscribed), 0)::BIGINT AS num_unsubscribed, max(num_recipients) AS num_recipients
FROM {_EVENTS} WHERE campaign_id IS NOT NULL GROUP BY campaign_id"""

TOP_UNSUBSCRIBED_CAMPAIGNS = _top_k_sql(
    f"SELECT campaign_id, num_opens, num_unsubscribed FROM ({CAMPAIGN_PERFORMANCE})",
    5,
    "num_unsubscribed",
)

_TIE_BREAKERS = (
    "campaign_id NULLS LAST, campaign_name NULLS LAST, num_recipients NULLS LAST"
)
_RANKING_ORDER = (
    f"num_opens DESC NULLS LAST, num_clicks DESC NULLS LAST, {_TIE_BREAKERS}"
)

CAMPAIGN_SUMMARY = f"""
SELECT side, row_number() OVER (PARTITION BY side ORDER BY {_RANKING_ORDER})::INT AS position,
    campaign_id, campaign_name, num_opens, num_clicks, num_recipients, format('{{:,}}', num_opens) AS opens_label,
    format('{{:,}}', num_clicks) AS clicks_label, format('{{:,}}', num_recipients) AS recipients_label
FROM (
    (SELECT 'highest' AS side, * FROM campaigns ORDER BY {_RANKING_ORDER} LIMIT 5)
    UNION ALL
    (SELECT 'lowest', * FROM campaigns ORDER BY num_opens NULLS LAST, num_clicks NULLS LAST, {_TIE_BREAKERS} LIMIT 5)
)"""

OPENS_BY_PERSONA = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, persona)::INT AS rank, persona, count(*) AS opens
FROM ({EVENTS_WITH_PERSONAS}) WHERE activity = 'Opened' AND persona IS NOT NULL GROUP BY persona"""

_IN_WINDOW = "other.last_gift_date BETWEEN e.last_gift_date - 7 AND e.last_gift_date"

OPENED_COUNT_7D = f"""
WITH opened AS (FROM {_EVENTS} WHERE activity = 'Opened')
SELECT campaign_id, contact_id, last_gift_date, total_gifts,
    (SELECT count(*) FROM opened other WHERE {_IN_WINDOW}) AS opened_count_7d
FROM opened e"""

AVG_GIFTS_7D = f"""
WITH event AS (FROM {_EVENTS} SEMI JOIN ({TOP_OPENED_CAMPAIGNS}) USING (campaign_id))
SELECT campaign_id, contact_id, activity, last_gift_date, (
    SELECT avg(other.total_gifts) FROM event other
    WHERE other.campaign_id = e.campaign_id AND other.activity = 'Opened' AND {_IN_WINDOW}
) AS avg_gifts_7d
FROM event e"""

CAMPAIGN_AVG_GIFTS_7D = f"SELECT campaign_id, avg(avg_gifts_7d) AS avg_gifts_7d FROM ({AVG_GIFTS_7D}) GROUP BY ALL"

CAMPAIGN_GIFTS_7D = f"""
WITH best AS (
    SELECT DISTINCT campaign_id FROM ({CAMPAIGN_SUMMARY}) WHERE side = 'highest' AND campaign_id IS NOT NULL
),
event AS (FROM {_EVENTS} SEMI JOIN best USING (campaign_id)),
pair AS (
    SELECT e.campaign_id, other.total_gifts
    FROM event e JOIN event other ON other.campaign_id = e.campaign_id AND {_IN_WINDOW}
)
SELECT campaign_id, coalesce(sum(total_gifts), 0)::DECIMAL(38,2) AS total_gifts_7d
FROM best LEFT JOIN pair USING (campaign_id) GROUP BY campaign_id"""

EXACT_CAMPAIGN_REACH = """
SELECT campaign_id, month, count(*) AS opens, count(DISTINCT contact_id) AS reach
FROM (SELECT *, date_trunc('month', activity_at)::DATE AS month FROM email_events)
WHERE activity = 'Opened' AND campaign_id IS NOT NULL AND contact_id IS NOT NULL AND activity_at IS NOT NULL
GROUP BY CUBE (campaign_id, month) HAVING count(*) > 0"""

CAMPAIGN_PERSONA_FUNNEL = f"""
SELECT campaign_id, coalesce(donor.persona, 'none') AS persona,
    count(DISTINCT contact_id) FILTER (activity = 'Sent') AS sent,
    count(DISTINCT contact_id) FILTER (activity = 'Opened') AS opened,
    count(DISTINCT contact_id) FILTER (activity = 'Clicked') AS clicked,
    count(DISTINCT contact_id) FILTER (activity = 'Unsubscribed') AS unsubscribed,
    (sent + opened - count(DISTINCT contact_id) FILTER (activity IN ('Sent', 'Opened'))) / nullif(sent, 0)
        AS open_rate
FROM email_events LEFT JOIN ({ASSIGN_PERSONAS}) donor ON account_id = contact_id
WHERE campaign_id IS NOT NULL AND contact_id IS NOT NULL GROUP BY 1, 2"""

MAILING_FATIGUE = """
WITH mailing AS (
    SELECT contact_id, campaign_id, (min(activity_at) FILTER (activity = 'Sent'))::DATE AS sent_on,
        bool_or(activity = 'Opened') AS opened, bool_or(activity = 'Unsubscribed') AS unsubscribed
    FROM email_events WHERE campaign_id IS NOT NULL AND contact_id IS NOT NULL
    GROUP BY contact_id, campaign_id HAVING sent_on IS NOT NULL
)
SELECT recent_mailings, count(*) AS n_mailings, avg(opened::INT) AS open_rate,
    avg(unsubscribed::INT) AS unsubscribe_rate
FROM (
    SELECT *, (
        SELECT count(*) FROM mailing
        WHERE contact_id = this.contact_id AND sent_on BETWEEN this.sent_on - 30 AND this.sent_on - 1
    ) AS recent_mailings
    FROM mailing this
)
GROUP BY recent_mailings"""

CAMPAIGN_AUDIENCE_OVERLAP = """
WITH opener AS (
    SELECT campaign_id, contact_id, count(*) OVER (PARTITION BY campaign_id) AS audience
    FROM email_events WHERE activity = 'Opened' AND contact_id IS NOT NULL GROUP BY campaign_id, contact_id
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS n_shared,
    count(*) / (any_value(a.audience + b.audience) - count(*)) AS overlap
FROM opener a JOIN opener b ON a.contact_id = b.contact_id AND a.campaign_id < b.campaign_id GROUP BY 1, 2"""

OPENED_IN_WEEK_BEFORE = """
    contact_id = account_id AND activity = 'Opened' AND campaign_id IS NOT NULL
    AND activity_at::DATE BETWEEN close_date - 7 AND close_date"""

GIFT_ATTRIBUTION_7D = f"""
SELECT campaign_id, count(*) AS n_gifts, count(DISTINCT account_id) AS n_donors,
    sum(amount)::DECIMAL(28,2) AS amount
FROM (
    SELECT * FROM ({GIFTS}) LEFT JOIN email_events ON {OPENED_IN_WEEK_BEFORE} WHERE closed
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY activity_at DESC, campaign_id) = 1
)
GROUP BY campaign_id"""

CAMPAIGN_GIVING_LIFT = f"""
WITH gift AS (SELECT * FROM ({GIFTS}) WHERE closed),
recipient AS (
    SELECT campaign_id, account_id, min(activity_at)::DATE AS day
    FROM email_events JOIN accounts ON account_id = contact_id
    WHERE activity = 'Sent' AND campaign_id IS NOT NULL AND activity_at IS NOT NULL GROUP BY ALL
),
outcome AS (
    SELECT campaign_id,
        EXISTS (
            FROM email_events e WHERE e.campaign_id = r.campaign_id AND contact_id = account_id
                AND activity = 'Opened' AND activity_at::DATE BETWEEN day AND day + 7
        ) AS opened,
        EXISTS (FROM gift g WHERE g.account_id = r.account_id AND close_date BETWEEN day AND day + 7) AS gave,
        EXISTS (FROM gift g WHERE g.account_id = r.account_id AND close_date BETWEEN day - 365 AND day - 1) AS recent
    FROM recipient r
)
SELECT campaign_id, count(*) AS n_recipients, count(rate) FILTER (opened) AS n_openers,
    count(rate) FILTER (opened AND gave) AS n_gave, coalesce(sum(rate) FILTER (opened), 0) AS expected,
    n_gave / nullif(expected, 0) AS lift
FROM (SELECT *, avg(gave::INT) FILTER (NOT opened) OVER (PARTITION BY campaign_id, recent) AS rate FROM outcome)
GROUP BY campaign_id"""
