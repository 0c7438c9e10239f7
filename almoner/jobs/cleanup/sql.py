"""DuckDB SQL for the ledger cleanup. Expects views named after the source tables."""

from almoner.plans.gifts.sql import LEDGER

# LIFO matching: a refund reverses the latest gift for which the rows from that gift through the refund
# contain equal numbers of gifts and refunds.
GIFT_LEDGER_CLEANUP = f"""
WITH short_ids AS (
    SELECT left(account_id, 15) AS short_id, min(account_id) AS full_id
    FROM accounts GROUP BY ALL HAVING count(DISTINCT account_id) = 1
),
repaired AS (
    SELECT row_no, close_date, amount, closed,
        coalesce(own_id, full_id) AS known_id, coalesce(own_id, full_id, account_id) AS account
    FROM ({LEDGER})
    LEFT JOIN (SELECT DISTINCT account_id AS own_id FROM accounts) ON own_id = account_id
    LEFT JOIN short_ids ON short_id = account_id
),
judged AS (
    SELECT *, min(row_no) FILTER (closed) OVER (PARTITION BY account, close_date, amount) AS first_row_no,
        CASE WHEN close_date IS NULL OR coalesce(amount, 0) = 0 THEN 'unusable' WHEN known_id IS NULL THEN 'no_account'
            WHEN NOT closed THEN 'open' WHEN first_row_no < row_no THEN 'duplicate' END AS reason
    FROM repaired
),
turns AS (
    SELECT row_no, account, amount, row_number() OVER so_far AS turn, sum(sign(amount)) OVER so_far AS balance
    FROM judged WHERE reason IS NULL
    WINDOW so_far AS (PARTITION BY account, abs(amount) ORDER BY close_date, amount DESC)
),
pairs AS (
    SELECT refund.row_no AS refund_no, arg_max(gift.row_no, gift.turn) AS gift_no
    FROM turns refund JOIN turns gift ON gift.account = refund.account AND gift.amount = -refund.amount
        AND gift.turn < refund.turn AND gift.balance - 1 = refund.balance
    WHERE refund.amount < 0 GROUP BY ALL
),
partners(row_no, partner) AS (FROM pairs UNION ALL SELECT gift_no, refund_no FROM pairs)
SELECT row_no, account AS account_id, close_date, amount,
    coalesce(reason, if(partner IS NULL, 'kept', 'reversed')) AS status,
    if(reason = 'duplicate', first_row_no, partner) AS related_row_no
FROM judged LEFT JOIN partners USING (row_no)"""
