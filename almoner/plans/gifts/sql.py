"""DuckDB SQL for the ledger queries. Expects views named after the source tables."""

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"
_MANTISSA = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def plain_number(text: str) -> str:
    """Return SQL that extracts a plain number from ``text`` as a string, or null if it does not match."""
    pattern = rf"^[{WHITE_SPACE}]*({_MANTISSA}(?:[eE][+-]?[0-9]+)?)[{WHITE_SPACE}]*$"
    return f"nullif(regexp_extract({text}, '{pattern}', 1), '')"


_UNDECORATED = (
    f"replace(regexp_replace(amount, '[A-Za-z(){WHITE_SPACE}]', '', 'g'), ',', '.')"
)

LEDGER = rf"""
SELECT *, year(close_date)::INT AS year, month(close_date)::INT AS month
FROM (
    SELECT * REPLACE (if(year(close_date) BETWEEN 1678 AND 2261, close_date, NULL) AS close_date)
    FROM (
        SELECT row_no, account_id, probability,
            coalesce(probability = '100%' OR {plain_number("probability")}::DOUBLE = 100, false) AS closed,
            TRY_CAST(coalesce({plain_number("amount")}, {plain_number(_UNDECORATED)}) AS DECIMAL(18,2))
                AS amount,
            CASE
                WHEN regexp_matches(trim(close_date, ' '), '^\d{{4}}-\d\d-\d\d($|[ T])')
                THEN try_strptime(left(trim(close_date, ' '), 10), '%Y-%m-%d')
                WHEN regexp_full_match(trim(close_date, ' '), '\d\d?/\d\d?/\d{{4}}')
                THEN try_strptime(trim(close_date, ' '), '%m/%d/%Y')
            END::DATE AS close_date
        FROM opportunities
    )
)"""

GIFTS = f"SELECT * FROM ({LEDGER}) WHERE account_id IS NOT NULL AND close_date IS NOT NULL AND amount > 0"

PARSE_AMOUNTS = f"SELECT row_no, amount FROM ({LEDGER})"

PARSE_DATES = f"SELECT row_no, close_date, year, month FROM ({LEDGER})"

CLOSED_OPPORTUNITIES = (
    f"SELECT row_no, account_id, amount, close_date FROM ({LEDGER}) WHERE closed"
)

_YEAR_COLUMNS = ", ".join(
    f"count(*) FILTER (year = {year}) AS times_donated_{year}, max(year = {year})::INT AS flag_donated_{year}"
    for year in range(2019, 2025)
)

DONOR_RECENT_YEARS = f"""
SELECT account_id, {_YEAR_COLUMNS}, count(DISTINCT year)::INT AS last_5_non0_years
FROM ({GIFTS}) WHERE year BETWEEN 2019 AND 2024 GROUP BY account_id"""

DONOR_RETENTION_COHORTS = f"""
WITH gift AS (SELECT *, min(year) OVER (PARTITION BY account_id) AS cohort_year FROM ({GIFTS}) WHERE year <= 2024),
cohort AS (SELECT cohort_year, count(DISTINCT account_id) AS cohort_size FROM gift GROUP BY ALL),
cell AS (SELECT *, unnest(range(cohort_year, 2025))::INT AS year FROM cohort)
SELECT cohort_year, year, cohort_size, count(DISTINCT account_id) AS active_donors,
    coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount, active_donors / cohort_size AS retention
FROM cell LEFT JOIN gift USING (cohort_year, year) GROUP BY cohort_year, year, cohort_size"""

GIVING_GAINS_AND_LOSSES = f"""
WITH yearly AS (
    SELECT account_id, year, sum(amount) AS given, min(year) OVER (PARTITION BY account_id) AS first_year
    FROM ({GIFTS}) GROUP BY account_id, year
)
SELECT year,
    CASE WHEN given IS NULL THEN 'lapsed' WHEN year = first_year THEN 'new' WHEN earlier IS NULL THEN 'recovered'
        WHEN given > earlier THEN 'upgraded' WHEN given < earlier THEN 'downgraded' ELSE 'same' END AS movement,
    count(*) AS n_donors, coalesce(sum(given), 0)::DECIMAL(28,2) AS amount,
    (amount - coalesce(sum(earlier), 0))::DECIMAL(28,2) AS change
FROM yearly FULL JOIN (SELECT account_id, year + 1 AS year, given AS earlier FROM yearly) USING (account_id, year)
WHERE year <= 2024 GROUP BY 1, 2"""

MONTHLY_GIVING_RUNS = f"""
WITH monthly AS (
    SELECT account_id, make_date(year, month, 1) AS m, sum(amount) AS given
    FROM ({GIFTS}) WHERE closed AND year <= 2024 GROUP BY ALL
),
start AS (
    SELECT account_id, m AS first_month FROM monthly this
    WHERE NOT EXISTS (FROM monthly WHERE account_id = this.account_id AND m = this.m - INTERVAL 1 MONTH)
)
SELECT monthly.account_id, first_month, max(m) AS last_month, count(*) AS n_months,
    sum(given)::DECIMAL(28,2) AS amount, max(m) >= DATE '2024-11-01' AS is_current
FROM monthly ASOF JOIN start ON monthly.account_id = start.account_id AND m >= first_month
GROUP BY ALL HAVING count(*) >= 6"""

GIFT_INTERVALS = f"""
SELECT account_id, count(*) AS n_intervals, avg(gap) AS mean_days, median(gap::DOUBLE) AS median_days,
    max(gap)::INT AS max_days
FROM (
    SELECT account_id, close_date - lag(close_date) OVER (PARTITION BY account_id ORDER BY close_date) AS gap
    FROM ({GIFTS})
)
WHERE gap > 0 GROUP BY account_id"""

WEIGHTED_PLEDGES_BY_MONTH = f"""
SELECT year, month, count(*) AS n_pledges, sum(amount)::DECIMAL(28,2) AS pledged,
    sum(amount * chance / 100) AS expected
FROM (SELECT *, {plain_number("regexp_replace(probability, '%$', '')")}::DOUBLE AS chance FROM ({LEDGER}))
WHERE close_date IS NOT NULL AND amount > 0 AND chance >= 0 AND chance < 100 GROUP BY year, month"""
