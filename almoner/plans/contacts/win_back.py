"""Build the win-back mailing list of recently lapsed donors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.plans.campaigns.events import OPENED, UNSUBSCRIBED, has_activity
from almoner.plans.donors.personas import SEGMENTATION_MEASURES, assign_personas
from almoner.plans.donors.profile import (
    giving_totals,
    profile_from_totals,
    value_donors,
    with_tenure,
)


def win_back_list(
    ledger: DataFrame, contacts: DataFrame, events: DataFrame, as_of_year: int
) -> DataFrame:
    """Return donors whose latest gift was last year, with that year's total and their latest email open time.

    A donor is included only if its ID matches a contact that is not opted out, unsubscribed or deceased.
    """
    last_year = as_of_year - 1
    extra_aggs = {
        "latest_gift_year": "max(year) FILTER (WHERE amount > 0)",
        "prev_year_amount": f"sum(amount) FILTER (WHERE amount > 0 AND year = {last_year})",
    }
    totals = giving_totals(
        ledger,
        as_of_year,
        *(F.expr(expr).alias(name) for name, expr in extra_aggs.items()),
    )
    donors = value_donors(
        with_tenure(profile_from_totals(totals, *extra_aggs), as_of_year)
    )
    personas = assign_personas(
        donors.select("account_id", *SEGMENTATION_MEASURES, *extra_aggs)
    )

    eligible_contacts = contacts.filter(
        "email_opt_out IS NOT TRUE AND deceased IS NOT TRUE"
    )
    email_engagement = (
        events.filter(has_activity(OPENED, UNSUBSCRIBED))
        .groupBy(F.col("contact_id").alias("account_id"))
        .agg(
            F.bool_or(has_activity(UNSUBSCRIBED)).alias("unsubscribed"),
            F.max(F.when(has_activity(OPENED), F.col("activity_at"))).alias(
                "last_open_at"
            ),
        )
    )
    return (
        personas.filter(F.col("latest_gift_year") == last_year)
        .join(
            eligible_contacts.selectExpr("contact_id AS account_id", "email"),
            "account_id",
        )
        .join(email_engagement, "account_id", "left")
        .filter("unsubscribed IS NOT TRUE")
        .select("account_id", "persona", "email", "prev_year_amount", "last_open_at")
    )
