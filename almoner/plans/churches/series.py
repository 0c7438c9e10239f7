"""Compare church and non-church giving by year, month, day and persona."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.arithmetic import MONEY_TOTAL_TYPE, money_sum
from almoner.functions.labels import month_name, short_dollars
from almoner.operators.distribution import add_cumulative_totals, quantile_contributions
from almoner.operators.periods import fill_period_gaps, trailing_sums
from almoner.operators.sharing import add_pushdown_barrier
from almoner.plans.churches.accounts import SEGMENTS, segment

MEASURES = ("total", *SEGMENTS)


def segment_sums() -> list[Column]:
    """Build the ``total``, ``church`` and ``not_church`` sum expressions for closed gifts."""
    amount_exprs = (
        "amount",
        "if(is_church, amount, NULL)",
        "if(is_church, NULL, amount)",
    )
    return [
        money_sum(F.expr(expr)).alias(name)
        for name, expr in zip(MEASURES, amount_exprs)
    ]


def monthly_giving(totals: DataFrame) -> DataFrame:
    """Sum dated ``aggregate_closed_gifts`` rows by year and month, pivoted by segment. Feeds both amount series."""
    dated_totals = totals.filter("year IS NOT NULL")
    return dated_totals.groupBy("year", "month").agg(
        F.sum("n_gifts").alias("n_gifts"), *segment_sums()
    )


def donors_gained_per_year(
    valid_accounts: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Count accounts by first-gift year, filling gaps with 0."""
    new_donor_counts = valid_accounts.groupBy(
        *per, F.col("first_gift_year").alias("year")
    ).agg(
        F.count("*").alias("total"),
        F.count_if("is_church").alias("church"),
        F.count_if(~F.col("is_church")).alias("not_church"),
    )
    return fill_period_gaps(new_donor_counts, "year", per)


def amount_by_year(monthly: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum closed gift amounts by year, filling gaps with 0."""
    yearly = monthly.groupBy(*per, "year").agg(
        *(money_sum(name).alias(name) for name in MEASURES)
    )
    return fill_period_gaps(yearly, "year", per)


def amount_by_month(
    monthly: DataFrame,
    as_of_year: int,
    lookback_years: int = 2,
    per: Sequence[str] = (),
) -> DataFrame:
    """Sum closed gift amounts by month of year, from ``as_of_year - lookback_years`` onward.

    Older gifts are excluded from the sums but still affect the range of months returned.
    """
    is_recent = F.col("year") >= as_of_year - lookback_years
    sum_aggs = (
        money_sum(F.when(is_recent, F.col(name))).alias(name) for name in MEASURES
    )
    return fill_period_gaps(monthly.groupBy(*per, "month").agg(*sum_aggs), "month", per)


def stack_series(**series: DataFrame) -> DataFrame:
    """Union the named series into one DataFrame with columns ``series, period, total, church, not_church``."""
    measures = [F.col(name).cast(MONEY_TOTAL_TYPE) for name in MEASURES]
    series_dfs = (
        df.select(
            F.lit(name).alias("series"), F.col(df.columns[0]).alias("period"), *measures
        )
        for name, df in series.items()
    )
    return reduce(DataFrame.union, series_dfs)


def format_amount_labels(monthly: DataFrame, as_of_year: int) -> DataFrame:
    """Format both amount series as chart labels, with month names and abbreviated currency amounts."""
    monthly = add_pushdown_barrier(monthly)
    stacked = stack_series(
        amount_by_year=amount_by_year(monthly),
        amount_by_month=amount_by_month(monthly, as_of_year),
    )
    month = F.when(F.col("series") == "amount_by_month", F.col("period"))
    labels = (short_dollars(F.col(name)).alias(f"{name}_label") for name in MEASURES)
    return stacked.select(
        "series", "period", month_name(month).alias("month_name"), *labels
    )


def daily_and_trailing_giving(gifts: DataFrame, days: int = 7) -> DataFrame:
    """Return daily totals and rolling sums (current day plus ``days`` preceding) from the first gift to the last."""
    daily = (
        gifts.groupBy(F.col("close_date").alias("day"))
        .agg(*segment_sums())
        .drop("total")
    )
    rolling_totals = trailing_sums(
        fill_period_gaps(daily, "day"), "day", SEGMENTS, days
    )
    trailing_cols = (
        F.col(f"trailing_{name}").cast(MONEY_TOTAL_TYPE).alias(f"{name}_{days}d")
        for name in SEGMENTS
    )
    up_to_last_gift = rolling_totals.filter("church IS NOT NULL")
    return up_to_last_gift.select(
        "day",
        *(F.col(name).cast(MONEY_TOTAL_TYPE) for name in SEGMENTS),
        *trailing_cols,
    )


def persona_cube(personas: DataFrame, valid_accounts: DataFrame) -> DataFrame:
    """Compute donor count, total giving and exact median by segment and persona, with ``total`` rows for both."""
    dimensions = ["segment", "persona"]
    donors = personas.join(valid_accounts, "account_id").select(
        segment(), "persona", F.col("amount_total").alias("value")
    )
    grouping_sets = [
        [*keys, "value"] for keys in (dimensions, dimensions[:1], dimensions[1:], [])
    ]
    value_counts = (
        donors.groupingSets(grouping_sets, *dimensions, "value")
        .agg(F.count("*").alias("ties"))
        .fillna("total", dimensions)
    )
    median_contributions = quantile_contributions(
        add_cumulative_totals(value_counts, dimensions), [Decimal("0.5")]
    )
    return median_contributions.groupBy(*dimensions).agg(
        F.max("n").alias("n_donors"),
        F.max("sum_all").cast(MONEY_TOTAL_TYPE).alias("amount_total"),
        F.sum("part").cast("double").alias("amount_median"),
    )
