"""DuckDB SQL for the church comparison queries, as of 2024. Expects views named after the source tables."""

from almoner.plans.donors.sql import ASSIGN_PERSONAS, half_even_div_sql
from almoner.plans.gifts.sql import LEDGER, WHITE_SPACE, plain_number

CLEAN_ACCOUNTS = f"""
SELECT account_id, record_type,
    coalesce(lower(regexp_replace(record_type, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g'))
        IN ('church', 'temple', 'religious institution'), false) AS is_church,
    whole_year::INT AS first_gift_year
FROM (SELECT *, trunc(TRY_CAST({plain_number("first_gift_year")} AS DOUBLE)) AS whole_year FROM accounts)
WHERE whole_year BETWEEN 0 AND 9999"""

CLOSED_GIFTS = f"""
SELECT row_no, account_id, amount, close_date, year, month, is_church
FROM ({LEDGER}) JOIN ({CLEAN_ACCOUNTS}) USING (account_id) WHERE closed AND close_date IS NOT NULL"""

SEGMENT_SUMS = """
    coalesce(sum(amount), 0)::DECIMAL(28,2) AS total,
    coalesce(sum(amount) FILTER (is_church), 0)::DECIMAL(28,2) AS church,
    coalesce(sum(amount) FILTER (NOT is_church), 0)::DECIMAL(28,2) AS not_church"""

DONORS_GAINED_PER_YEAR = f"""
WITH account AS ({CLEAN_ACCOUNTS})
SELECT year, count(first_gift_year) AS total, count(*) FILTER (is_church) AS church,
    count(*) FILTER (NOT is_church) AS not_church
FROM (SELECT unnest(generate_series(min(first_gift_year), max(first_gift_year)))::INT AS year FROM account)
LEFT JOIN account ON year = first_gift_year GROUP BY year"""

CLOSED_AMOUNT_BY_YEAR = f"""
WITH gift AS ({CLOSED_GIFTS})
SELECT year, {SEGMENT_SUMS}
FROM (SELECT unnest(generate_series(min(year), max(year)))::INT AS year FROM gift)
LEFT JOIN gift USING (year) GROUP BY year"""

CLOSED_AMOUNT_BY_MONTH = f"""
WITH gift AS ({CLOSED_GIFTS})
SELECT month, {SEGMENT_SUMS}
FROM (SELECT unnest(generate_series(min(month), max(month)))::INT AS month FROM gift)
LEFT JOIN (FROM gift WHERE year >= 2022) USING (month) GROUP BY month"""

CHURCH_SERIES = f"""
SELECT series, period, COLUMNS(['total', 'church', 'not_church'])::DECIMAL(28,2)
FROM (
    SELECT 'donors_gained', * FROM ({DONORS_GAINED_PER_YEAR})
    UNION ALL SELECT 'amount_by_year', * FROM ({CLOSED_AMOUNT_BY_YEAR})
    UNION ALL SELECT 'amount_by_month', * FROM ({CLOSED_AMOUNT_BY_MONTH})
) stacked(series, period, total, church, not_church)"""


def _label(col_name: str) -> str:
    scale_cases = " ".join(
        f"WHEN {col_name} >= {scale} THEN ({half_even_div_sql(col_name, str(scale // 10))}::BIGINT * 0.1) || '{suffix}'"
        for scale, suffix in ((10**9, "B"), (10**6, "M"), (10**3, "K"))
    )
    return f"'$' || CASE {scale_cases} ELSE {half_even_div_sql(col_name, '1')}::VARCHAR END AS {col_name}_label"


LABEL_CHURCH_SERIES = f"""
SELECT series, period, if(series = 'amount_by_month', monthname(make_date(2000, period, 1)), '') AS month_name,
    {_label("total")}, {_label("church")}, {_label("not_church")}
FROM ({CHURCH_SERIES}) WHERE series != 'donors_gained'"""

CHURCH_GIVING_TRAILING_7D = f"""
WITH gift AS ({CLOSED_GIFTS}),
daily AS (
    SELECT day, {SEGMENT_SUMS}
    FROM (SELECT unnest(generate_series(min(close_date), max(close_date), INTERVAL 1 DAY))::DATE AS day FROM gift)
    LEFT JOIN gift ON day = close_date GROUP BY day
)
SELECT day, church, not_church, (sum(church) OVER week)::DECIMAL(28,2) AS church_7d,
    (sum(not_church) OVER week)::DECIMAL(28,2) AS not_church_7d
FROM daily WINDOW week AS (ORDER BY day ROWS 7 PRECEDING)"""

CHURCH_PERSONA_CUBE = f"""
SELECT coalesce(side, 'total') AS segment, coalesce(name, 'total') AS persona, count(*) AS n_donors,
    sum(given)::DECIMAL(28,2) AS amount_total, median(given::DOUBLE) AS amount_median
FROM (
    SELECT if(is_church, 'church', 'not_church') AS side, persona AS name, amount_total AS given
    FROM ({ASSIGN_PERSONAS}) JOIN ({CLEAN_ACCOUNTS}) USING (account_id)
)
GROUP BY CUBE (side, name) HAVING count(*) > 0"""
