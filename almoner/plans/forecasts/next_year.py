"""Predict whether and how much each donor will give next year.

Models are trained on year-end snapshots, with account history as features and the next year's giving as the label.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.operators.periods import fill_period_gaps
from almoner.operators.regression import fit_linear_regression, fit_logistic_regression
from almoner.plans.gifts.ledger import gifts
from almoner.sources.scratch import materialize

# Features are SQL expressions over the columns of ``year_end_histories``.
_RECENCY_FREQUENCY_FEATURES = (
    "ln(1 + gifts_this_year)",
    "ln(1 + gifts_year_before)",
    "ln(gifts_ever)",
    "ln(1 + days_silent / 30)",
    "least(days_silent / 365, 10)",
    "ln(1 + least(years_known, 20))",
    "years_known = 0",
)
_GIFT_SIZE_FEATURE = "ln(1 + amount_ever / gifts_ever)"
_CURRENT_YEAR_FEATURES = ("gifts_this_year > 0", "ln(1 + amount_this_year)")

# Cap predictions so they stay finite for donors far outside the training distribution.
_MAX_MULTIPLE_OF_PAST_GIVING = 1000


def year_end_histories(ledger: DataFrame, predicted_year: int) -> DataFrame:
    """Build one snapshot per account and year-end, from the first gift up to but excluding ``predicted_year``.
    Each row is labelled with ``amount_next_year``, and the latest snapshots have ``years_ago`` 0.
    """
    yearly = (
        gifts(ledger)
        .filter(F.col("year") <= predicted_year)
        .groupBy("account_id", "year")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS gifts",
                    "sum(amount) AS amount",
                    "unix_date(max(close_date)) AS day",
                ),
            )
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("year")
    last_gift_day = F.max(F.expr("if(gifts > 0, day, NULL)")).over(account_window)
    histories = fill_period_gaps(
        yearly, "year", ["account_id"], through=predicted_year
    ).select(
        "account_id",
        (predicted_year - 1 - F.col("year")).alias("years_ago"),
        F.col("gifts").alias("gifts_this_year"),
        F.lag("gifts", 1, 0).over(account_window).alias("gifts_year_before"),
        F.sum("gifts").over(account_window).alias("gifts_ever"),
        F.col("amount").alias("amount_this_year"),
        F.sum("amount").over(account_window).alias("amount_ever"),
        (F.expr("unix_date(make_date(year, 12, 31))") - last_gift_day).alias(
            "days_silent"
        ),
        (F.row_number().over(account_window) - 1).alias("years_known"),
        F.lead("amount").over(account_window).alias("amount_next_year"),
    )
    return materialize(histories.filter("years_ago >= 0"))


def lapse_probabilities(
    ledger: DataFrame, predicted_year: int, training_years: int = 3
) -> DataFrame:
    """Return the lapse probability and actual outcome for each donor who gave in the prior year.

    The classifier is trained on the last ``training_years`` labelled snapshots; features use the full gift history.
    """
    active = year_end_histories(ledger, predicted_year).filter("gifts_this_year > 0")
    lapsed = "amount_next_year = 0"
    probability = fit_logistic_regression(
        active.filter(F.col("years_ago").between(1, training_years)),
        [*_RECENCY_FREQUENCY_FEATURES, _GIFT_SIZE_FEATURE],
        lapsed,
    )
    return active.filter("years_ago = 0").select(
        "account_id",
        F.expr(lapsed).alias("lapsed"),
        probability.alias("lapse_probability"),
    )


def predicted_giving(
    ledger: DataFrame, predicted_year: int, training_years: int = 3
) -> DataFrame:
    """Return the prior-year, actual and predicted giving for each past donor.

    Uses a two-part model: a classifier for whether the donor gives and a regression for the conditional amount.
    They are combined in log space so that a few very large gifts do not inflate the prediction.
    The regression is trained on all labelled year-ends, and the classifier on the last ``training_years``.
    """
    histories = year_end_histories(ledger, predicted_year)
    training = histories.filter("years_ago > 0")
    donated = "amount_next_year > 0"
    features = [
        *_RECENCY_FREQUENCY_FEATURES,
        _GIFT_SIZE_FEATURE,
        *_CURRENT_YEAR_FEATURES,
    ]
    probability = fit_logistic_regression(
        training.filter(F.col("years_ago") <= training_years), features, donated
    )
    log_amount = fit_linear_regression(
        training.filter(donated), features, "ln(1 + amount_next_year)"
    )
    max_log_amount = F.log1p(F.col("amount_ever") * _MAX_MULTIPLE_OF_PAST_GIVING)
    return histories.filter("years_ago = 0").select(
        "account_id",
        F.col("amount_this_year").alias("prev_amount"),
        F.col("amount_next_year").alias("actual_amount"),
        F.expm1(
            probability * F.least(F.greatest(log_amount, F.lit(0.0)), max_log_amount)
        ).alias("predicted_amount"),
    )
