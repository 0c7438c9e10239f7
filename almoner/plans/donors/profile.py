"""Build giving profiles with one row per account.

Profiles are built in two steps. ``giving_totals`` computes only counts, sums, minimums and maximums, so partial
aggregates from separate batches can be merged. ``profile_from_totals`` then derives the published measures.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.arithmetic import money_sum, safe_divide

_MIN_MEASURES = ("amount_min", "start_year", "first_month")
_MAX_MEASURES = ("amount_max", "latest_year", "latest_month")

# Maps the column prefix of each separately reported year to its offset back from the as-of year.
_REPORTED_YEARS = {"this_year": 0, "prev_year": 1}


def giving_totals(ledger: DataFrame, as_of_year: int, *extra_aggs: Column) -> DataFrame:
    """Compute mergeable totals and any ``extra_aggs`` per account in one pass. Pledges are treated as gifts."""
    agg_exprs = [
        "min(amount) AS amount_min",
        "max(amount) AS amount_max",
        "count(amount) AS n_amounts",
        "min(year) AS start_year",
        "max(year) AS latest_year",
        "min(month) AS first_month",
        "max(month) AS latest_month",
        "sum(month) AS month_sum",
        "count(month) AS n_dated",
        "count_if(amount > 0 AND year IS NOT NULL) AS n_gifts",
    ]
    sum_aggs = [money_sum("amount").alias("amount_total")]
    for prefix, years_ago in _REPORTED_YEARS.items():
        in_year = f"year = {as_of_year - years_ago}"
        agg_exprs.append(f"count_if({in_year}) AS {prefix}_n_rows")
        agg_exprs.append(
            f"count_if({in_year} AND amount IS NOT NULL) AS {prefix}_n_amounts"
        )
        sum_aggs.append(
            money_sum(F.expr(f"if({in_year}, amount, NULL)")).alias(f"{prefix}_sum")
        )
    by_account = ledger.filter("account_id IS NOT NULL").groupBy("account_id")
    return by_account.agg(*map(F.expr, agg_exprs), *sum_aggs, *extra_aggs)


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial ``giving_totals`` results into one row per account."""

    def merge_measure(name: str) -> Column:
        return (
            F.min
            if name in _MIN_MEASURES
            else F.max if name in _MAX_MEASURES else F.sum
        )(name)

    measure_fields = [field for field in totals.schema if field.name != "account_id"]
    return totals.groupBy("account_id").agg(
        *(
            merge_measure(field.name).cast(field.dataType).alias(field.name)
            for field in measure_fields
        )
    )


def profile_from_totals(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive the sixteen profile measures from ``totals``, passing through ``extra_cols``.

    ``first_month`` and ``latest_month`` are the minimum and maximum month number across all years.
    ``non_zero_counts`` counts dated positive amounts, but its two yearly variants count every row in their
    year. Measures with no qualifying rows are null, except ``amount_total``, which is 0.
    """
    yearly_measures = [
        measure
        for prefix in _REPORTED_YEARS
        for measure in (
            F.expr(f"nullif({prefix}_n_rows, 0) AS {prefix}_non_zero_counts"),
            F.expr(
                f"if({prefix}_n_rows > 0, {prefix}_sum, NULL) AS {prefix}_amount_total"
            ),
            safe_divide(f"{prefix}_sum", f"{prefix}_n_amounts").alias(
                f"{prefix}_amount_mean"
            ),
        )
    ]
    return totals.select(
        "account_id",
        "amount_min",
        "amount_max",
        safe_divide("amount_total", "n_amounts").alias("amount_mean"),
        "start_year",
        "latest_year",
        "first_month",
        safe_divide("month_sum", "n_dated").alias("avg_month"),
        "latest_month",
        "amount_total",
        F.expr("if(amount_max > 0, n_gifts, NULL) AS non_zero_counts"),
        *yearly_measures,
        *extra_cols,
    )


def donor_profile(ledger: DataFrame, as_of_year: int) -> DataFrame:
    """Build a giving profile for every account in the ledger."""
    return profile_from_totals(giving_totals(ledger, as_of_year))


def with_tenure(profile: DataFrame, as_of_year: int) -> DataFrame:
    """Add years since the first and latest dated rows, plus amount and gift count per year of account age.

    ``average_time_between_donation`` is the established column name for gifts per year. Future dates produce
    negative years, and both rates are null when the account age is 0.
    """
    account_age = as_of_year - F.col("start_year")
    return profile.withColumns(
        {
            "account_age": account_age,
            "dormancy_years": as_of_year - F.col("latest_year"),
            "average_total_donation": safe_divide("amount_total", account_age),
            "average_time_between_donation": safe_divide(
                "non_zero_counts", account_age
            ),
        }
    )


def full_profile(ledger: DataFrame, as_of_year: int) -> DataFrame:
    """Return ``donor_profile`` with the tenure columns added."""
    return with_tenure(donor_profile(ledger, as_of_year), as_of_year)


def value_donors(profile: DataFrame) -> DataFrame:
    """Filter to accounts with positive giving net of refunds."""
    return profile.filter("amount_total > 0")


def potential_donors(profile: DataFrame) -> DataFrame:
    """Filter to accounts with opportunities but no positive net giving, such as volunteers."""
    return profile.filter("amount_total <= 0")
