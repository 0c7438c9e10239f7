"""Giving patterns over time: recent activity, retention, gains and losses, gift frequency, and open pledges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.arithmetic import money_sum, safe_divide
from almoner.functions.numbers import parse_percent
from almoner.operators.periods import fill_period_gaps
from almoner.plans.gifts.ledger import gifts, received_gifts


def recent_giving_by_year(
    ledger: DataFrame, as_of_year: int, n_years: int = 6
) -> DataFrame:
    """Return yearly gift counts, 0/1 giving flags and the sum of the flags for each recently active account.

    ``last_5_non0_years`` covers the as-of year and the five before it, so it can reach 6.
    """
    years = range(as_of_year - n_years + 1, as_of_year + 1)
    counts = (
        gifts(ledger)
        .filter(F.col("year").between(years[0], years[-1]))
        .groupBy("account_id")
        .agg(
            *(
                F.expr(f"count_if(year = {year}) AS times_donated_{year}")
                for year in years
            )
        )
    )
    flags = {year: f"CAST(times_donated_{year} > 0 AS INT)" for year in years}
    year_exprs = [
        expr
        for year in years
        for expr in (f"times_donated_{year}", f"{flags[year]} AS flag_donated_{year}")
    ]
    return counts.selectExpr(
        "account_id", *year_exprs, f"{' + '.join(flags.values())} AS last_5_non0_years"
    )


def retention_cohorts(ledger: DataFrame, as_of_year: int) -> DataFrame:
    """Compute yearly active donors, giving and retention for each cohort, defined by year of first gift."""
    cohort_activity = (
        _yearly_giving(ledger, as_of_year)
        .withColumn("cohort_year", F.min("year").over(Window.partitionBy("account_id")))
        .groupBy("cohort_year", "year")
        .agg(F.count("*").alias("active_donors"), money_sum("amount").alias("amount"))
    )
    cohort_size = F.first("active_donors").over(
        Window.partitionBy("cohort_year").orderBy("year")
    )
    return (
        fill_period_gaps(
            cohort_activity, "year", per=["cohort_year"], through=as_of_year
        )
        .select(
            "cohort_year",
            "year",
            cohort_size.alias("cohort_size"),
            "active_donors",
            "amount",
        )
        .withColumn("retention", safe_divide("active_donors", "cohort_size"))
    )


def gains_and_losses(ledger: DataFrame, as_of_year: int) -> DataFrame:
    """Break down year-over-year giving into donor count, amount and ``change`` per movement category.

    A donor is ``new``, ``recovered`` after a gap, ``upgraded``, ``same``, ``downgraded``, or ``lapsed`` if it
    gave in the prior year but not the current one. Each year's changes sum to the change in its total.
    """
    account_window = Window.partitionBy("account_id").orderBy("year")
    year_over_year = _yearly_giving(ledger, as_of_year).withColumns(
        {
            "pause": F.col("year") - F.lag("year").over(account_window) - 1,
            "before": F.lag("amount").over(account_window),
            "next_year": F.lead("year").over(account_window),
        }
    )
    movement = """CASE WHEN pause IS NULL THEN 'new' WHEN pause > 0 THEN 'recovered'
        WHEN amount > before THEN 'upgraded' WHEN amount < before THEN 'downgraded' ELSE 'same' END"""
    active_row = f"struct(year, {movement} AS movement, amount, amount - if(pause = 0, before, 0) AS change)"
    lapsed_row = (
        "struct(year + 1 AS year, 'lapsed' AS movement, 0 AS amount, -amount AS change)"
    )
    movements = year_over_year.selectExpr(
        f"inline(array({active_row}, if(next_year = year + 1, NULL, {lapsed_row})))"
    )
    return (
        movements.filter(F.col("year") <= as_of_year)
        .groupBy("year", "movement")
        .agg(
            F.count("*").alias("n_donors"),
            money_sum("amount").alias("amount"),
            money_sum("change").alias("change"),
        )
    )


def _yearly_giving(ledger: DataFrame, as_of_year: int) -> DataFrame:
    """Aggregate gifts by account and year to keep per-account window partitions small."""
    gifts_to_date = gifts(ledger).filter(F.col("year") <= as_of_year)
    return gifts_to_date.groupBy("account_id", "year").agg(
        F.sum("amount").alias("amount")
    )


def monthly_giving_runs(
    ledger: DataFrame, as_of_year: int, min_months: int = 6
) -> DataFrame:
    """Find each account's runs of at least ``min_months`` consecutive calendar months with received gifts.

    The export does not flag recurring gifts, so monthly donors are inferred from runs. A run ``is_current`` if
    it reaches November of the as-of year, as December's gift may not have been entered yet.
    """
    monthly = (
        received_gifts(ledger)
        .filter(F.col("year") <= as_of_year)
        .groupBy("account_id", "year", "month")
        .agg(F.sum("amount").alias("amount"))
    )
    # Gaps and islands: the month index minus the row number is constant within a run.
    run = F.expr("12 * year + month") - F.row_number().over(
        Window.partitionBy("account_id").orderBy("year", "month")
    )
    runs = (
        monthly.withColumn("run", run)
        .groupBy("account_id", "run")
        .agg(
            F.expr("min(make_date(year, month, 1)) AS first_month"),
            F.expr("max(make_date(year, month, 1)) AS last_month"),
            F.count("*").alias("n_months"),
            money_sum("amount").alias("amount"),
        )
    )
    long_runs = runs.filter(F.col("n_months") >= min_months).drop("run")
    return long_runs.withColumn(
        "is_current", F.expr(f"last_month >= make_date({as_of_year}, 11, 1)")
    )


def gift_intervals(ledger: DataFrame) -> DataFrame:
    """Compute the count, mean, median and maximum of the intervals in days between each account's gift dates.

    Dates are deduplicated first, so even a skewed catch-all account has at most one row per calendar day.
    """
    previous_date = F.lag("close_date").over(
        Window.partitionBy("account_id").orderBy("close_date")
    )
    gift_dates = gifts(ledger).select("account_id", "close_date").distinct()
    intervals = gift_dates.withColumn(
        "days", F.datediff("close_date", previous_date)
    ).filter("days IS NOT NULL")
    return intervals.groupBy("account_id").agg(
        F.count("*").alias("n_intervals"),
        F.avg("days").alias("mean_days"),
        F.median("days").alias("median_days"),
        F.max("days").alias("max_days"),
    )


def weighted_pledges(ledger: DataFrame) -> DataFrame:
    """Return the count, face value and probability-weighted value of open pledges per expected close month."""
    probability = parse_percent(F.col("probability"))
    # Most rows are closed; matching the literals lets predicate pushdown drop them before any parsing.
    pledges = ledger.filter(
        ~F.col("probability").isin("100%", "100")
        & (probability >= 0)
        & (probability < 100)
    )
    return (
        pledges.filter("close_date IS NOT NULL AND amount > 0")
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("n_pledges"),
            money_sum("amount").alias("pledged"),
            (F.sum(F.col("amount") * probability.cast("double")) / 100).alias(
                "expected"
            ),
        )
    )
