"""DuckDB SQL for the donor and persona queries, as of 2024. Expects views named after the source tables."""

from almoner.plans.gifts.sql import LEDGER


def half_even_div_sql(total: str, count: str) -> str:
    """Return SQL for ``total / count`` rounded half-even to an integer. ``total`` must have at most two decimals."""
    cents = f"(({total})::DECIMAL(38,2) * 100)::HUGEINT"
    divisor = f"(100 * nullif({count}, 0)::HUGEINT)"
    quotient = f"(abs({cents}) // {divisor})"
    twice_remainder = f"2 * (abs({cents}) % {divisor})"
    return f"(sign({cents}) * ({quotient} + ({twice_remainder} + {quotient} % 2 > {divisor})::INT))"


DONOR_PROFILE = f"""
WITH entry AS (SELECT * FROM ({LEDGER}) WHERE account_id IS NOT NULL),
overall AS (
    SELECT account_id, min(amount) AS amount_min, max(amount) AS amount_max, avg(amount) AS amount_mean,
        min(year) AS start_year, max(year) AS latest_year,
        min(month) AS first_month, avg(month) AS avg_month, max(month) AS latest_month,
        coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_total
    FROM entry GROUP BY account_id
),
positive AS (SELECT account_id, count(close_date) AS n FROM entry WHERE amount > 0 GROUP BY account_id),
yearly AS (
    SELECT account_id, year, count(*) AS n, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total, avg(amount) AS mean
    FROM entry GROUP BY account_id, year
)
SELECT o.*, positive.n AS non_zero_counts,
    t.n AS this_year_non_zero_counts, t.total AS this_year_amount_total, t.mean AS this_year_amount_mean,
    p.n AS prev_year_non_zero_counts, p.total AS prev_year_amount_total, p.mean AS prev_year_amount_mean
FROM overall o
LEFT JOIN positive USING (account_id)
LEFT JOIN (FROM yearly WHERE year = 2024) t USING (account_id)
LEFT JOIN (FROM yearly WHERE year = 2023) p USING (account_id)"""

_FULL_PROFILE = f"""
SELECT *, 2024 - start_year AS account_age, 2024 - latest_year AS dormancy_years,
    amount_total::DOUBLE / nullif(account_age, 0) AS average_total_donation,
    non_zero_counts / nullif(account_age, 0) AS average_time_between_donation
FROM ({DONOR_PROFILE})"""

DONOR_TENURE = f"""
SELECT account_id, account_age, dormancy_years, average_total_donation, average_time_between_donation
FROM ({_FULL_PROFILE})"""

VALUE_DONORS = f"SELECT * FROM ({_FULL_PROFILE}) WHERE amount_total > 0"

POTENTIAL_DONORS = f"SELECT * FROM ({_FULL_PROFILE}) WHERE amount_total <= 0"

_MEASURES = ("amount_total", "non_zero_counts", "dormancy_years")
_LEVELS = "[0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99, 1]"
_QUANTILES = ", ".join(
    f"unnest(quantile_cont({name}::DOUBLE, {_LEVELS})) AS {name}" for name in _MEASURES
)

DONOR_QUANTILES = f"SELECT unnest({_LEVELS})::DECIMAL(3,2) AS quantile, {_QUANTILES} FROM ({VALUE_DONORS})"

_RANKS = ", ".join(f"""CASE WHEN {name} IS NOT NULL THEN
        (rank() OVER (ORDER BY {name} NULLS LAST) + (count(*) OVER (PARTITION BY {name}) - 1) / 2)
        / count({name}) OVER () END AS {name}_percentiles""" for name in _MEASURES)

DONOR_PERCENTILE_RANKS = f"SELECT account_id, {_RANKS} FROM ({VALUE_DONORS})"

GIVING_CONCENTRATION = f"""
WITH donor AS (
    SELECT amount_total, row_number() OVER (ORDER BY amount_total DESC) AS place, count(*) OVER () AS n,
        sum(amount_total) OVER () AS all_giving
    FROM ({VALUE_DONORS})
)
SELECT p::INT AS top_percent, count(*) AS n_donors, sum(amount_total)::DECIMAL(28,2) AS amount,
    min(amount_total) AS smallest_total, sum(amount_total)::DOUBLE / any_value(all_giving) AS share
FROM range(1, 101) percents(p) JOIN donor ON (place - 1) * 100 < p * n GROUP BY p"""

# Interpolated thresholds have at most four decimal places, so rounding only removes floating-point error.
_CUT_POINTS = """
    round(quantile_cont(amount_total::DOUBLE, 0.33), 4) AS amount_q33,
    round(quantile_cont(amount_total::DOUBLE, 0.67), 4) AS amount_q67,
    median(dormancy_years::DOUBLE) AS dormancy_median"""

_PERSONA = """
    CASE
        WHEN amount_total <= amount_q33 THEN if(dormancy_years < dormancy_median, 'Yara', 'Beth')
        WHEN amount_total >= amount_q67 THEN if(dormancy_years < dormancy_median, 'Gary', 'Laura')
        ELSE if(dormancy_years < dormancy_median, 'Ryan', 'Peter')
    END AS persona"""

PERSONA_THRESHOLDS = f"SELECT {_CUT_POINTS} FROM ({VALUE_DONORS})"

DONOR_VALUES = f"""
WITH donor AS (SELECT *, {_RANKS} FROM ({VALUE_DONORS}))
SELECT donor.*, {_PERSONA},
    CASE persona
        WHEN 'Gary' THEN 'Gold' WHEN 'Ryan' THEN 'Green' WHEN 'Yara' THEN 'Light Blue'
        WHEN 'Laura' THEN 'Purple' WHEN 'Peter' THEN 'Dark Blue' WHEN 'Beth' THEN 'Red'
    END AS persona_group
FROM donor, (SELECT {_CUT_POINTS} FROM donor) WHERE dormancy_years IS NOT NULL"""

ASSIGN_PERSONAS = f"SELECT account_id, amount_total, dormancy_years, persona, persona_group FROM ({DONOR_VALUES})"

ACCOUNTS_WITH_PERSONAS = f"""
SELECT accounts.*, month(last_close_date)::INT AS last_close_month, donor.* EXCLUDE (account_id)
FROM accounts LEFT JOIN ({DONOR_VALUES}) donor ON donor.account_id = accounts.account_id"""

DONOR_HISTOGRAMS = f"""
WITH edge(metric, edges) AS (
    VALUES ('amount_total', [0, 500, 1000, 5000, 10000, 100000]), ('non_zero_counts', [0, 5, 10, 50, 100]),
        ('dormancy_years', [0, 2, 4, 6, 8, 10, 20])
),
bin AS (SELECT metric, unnest(edges[:-2]) AS lo, unnest(edges[2:]) AS hi, edges[-1] AS last_edge FROM edge),
measured AS (
    SELECT unnest(['amount_total', 'non_zero_counts', 'dormancy_years']) AS metric,
        unnest([amount_total, non_zero_counts, dormancy_years]) AS x
    FROM ({DONOR_VALUES})
)
SELECT bin.metric, lo, hi, count(*) FILTER (x >= lo AND (x < hi OR x = hi AND hi = last_edge)) AS n
FROM bin LEFT JOIN measured USING (metric) GROUP BY ALL"""

PERSONA_SUMMARY = f"""
SELECT persona,
    format('{{}} 33% amount, {{}} dormancy ({{}} value, {{}} donors)',
        CASE WHEN persona IN ('Gary', 'Laura') THEN 'Top' WHEN persona IN ('Yara', 'Beth') THEN 'Lowest'
            ELSE 'Middle' END,
        if(persona IN ('Gary', 'Ryan', 'Yara'), 'low', 'high'),
        CASE WHEN persona IN ('Gary', 'Laura') THEN 'high' WHEN persona IN ('Yara', 'Beth') THEN 'low'
            ELSE 'medium' END,
        if(persona IN ('Gary', 'Ryan', 'Yara'), 'active', 'dormant')) AS description,
    sum(amount_total)::DECIMAL(28,2) AS total_amount,
    ({half_even_div_sql("100 * sum(amount_total)", "count(*)")}::DECIMAL(30,0) * 0.01)::DECIMAL(28,2) AS avg_amount,
    count(*) AS account_count,
    sum(non_zero_counts)::BIGINT AS total_donations,
    ({half_even_div_sql("100 * sum(non_zero_counts)", "count(*)")}::BIGINT * 0.01)::DECIMAL(18,2) AS avg_donations,
    ({half_even_div_sql("100 * sum(dormancy_years)", "count(*)")}::BIGINT * 0.01)::DECIMAL(18,2) AS avg_dormancy,
    row_number() OVER (ORDER BY sum(non_zero_counts) DESC, persona)::INT AS activity_rank
FROM ({DONOR_VALUES}) GROUP BY persona"""

DONOR_LEADERBOARD = f"""
SELECT *, '#' || rank AS rank_label,
    if(length(account_id) > 15, account_id[:15] || '...', account_id) AS account_label,
    format('${{:,}}', {half_even_div_sql("amount_total", "1")}::BIGINT) AS amount_label,
    format('{{:,}}', non_zero_counts) AS count_label, dormancy_years || '.0' AS dormancy_label
FROM (
    SELECT persona, row_number() OVER (PARTITION BY persona ORDER BY amount_total DESC, account_id)::INT AS rank,
        account_id, amount_total, non_zero_counts, dormancy_years
    FROM ({DONOR_VALUES})
)
WHERE rank <= 10"""

PERSONA_HISTORY = f"""
WITH donor AS (
    SELECT y::INT AS as_of_year, account_id, sum(amount)::DECIMAL(28,2) AS amount_total,
        (y - max(year))::INT AS dormancy_years
    FROM range(2019, 2025) years(y) JOIN ({LEDGER}) ON year <= y
    WHERE account_id IS NOT NULL GROUP BY y, account_id HAVING sum(amount) > 0
)
SELECT donor.*, {_PERSONA}
FROM donor JOIN (SELECT as_of_year, {_CUT_POINTS} FROM donor GROUP BY as_of_year) USING (as_of_year)"""

PERSONA_MIGRATION = f"""
WITH history AS ({PERSONA_HISTORY}),
move AS (
    SELECT coalesce(a.persona, 'none') AS from_persona, coalesce(b.persona, 'none') AS to_persona,
        count(*) AS n_accounts
    FROM (FROM history WHERE as_of_year = 2023) a
    FULL JOIN (FROM history WHERE as_of_year = 2024) b USING (account_id)
    GROUP BY ALL
)
SELECT *, n_accounts / sum(n_accounts) OVER (PARTITION BY from_persona) AS share FROM move"""

ADDRESS_DISTRIBUTION = """
SELECT mailing_state AS state, mailing_city AS city, count(*) AS n
FROM addresses WHERE mailing_state IS NOT NULL AND mailing_city IS NOT NULL GROUP BY ALL"""

PERSONA_BY_STATE = f"""
SELECT state, persona, count(*) AS n_donors, sum(amount_total)::DECIMAL(28,2) AS amount_total
FROM ({ASSIGN_PERSONAS})
LEFT JOIN (SELECT DISTINCT account_id, mailing_state AS state FROM addresses WHERE mailing_state IS NOT NULL)
    USING (account_id)
GROUP BY ALL"""
