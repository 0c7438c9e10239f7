"""Resolve truncated account ids, match refunds to gifts, and label excluded rows with a reason."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.jobs.concurrency import run_concurrently
from almoner.operators.joins import lookup_join
from almoner.plans.gifts.ledger import is_closed, parse_ledger
from almoner.sources.csv_tables import read_csv_table, write_csv_table
from almoner.sources.locations import Location
from almoner.sources.scratch import materialize

CLEAN_LEDGER = "clean_ledger"
SET_ASIDE = "set_aside"

# The CRM displays ids without their last three characters, and they are sometimes entered that way.
_SHORT_ID_LENGTH = 15
_PAYMENT_KEY = ["account_id", "close_date", "amount"]


def classify_opportunities(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each parsed opportunity with its resolved account id, ``status``, ``related_row_no`` and raw values.

    The first matching rule sets the status:

    - ``unusable``: the date is null, or the amount is null or zero
    - ``no_account``: no matching account, even after resolving truncated ids
    - ``open``: not closed
    - ``duplicate``: an earlier closed row (``related_row_no``) has the same account, date and amount
    - ``reversed``: a gift and its matching refund, linked to each other by ``related_row_no``
    - ``kept``: all other rows, including unmatched refunds
    """
    validated = materialize(_with_row_errors(opportunities, accounts))
    payments = (
        validated.filter("fault IS NULL")
        .groupBy(*_PAYMENT_KEY)
        .agg(F.min("row_no").alias("first_row_no"))
    )
    joined = lookup_join(
        validated,
        materialize(_match_refunds_to_gifts(payments)),
        _PAYMENT_KEY,
        spread_by="hash(row_no)",
    )
    return joined.selectExpr(
        "row_no",
        *_PAYMENT_KEY,
        """CASE WHEN fault IS NOT NULL THEN fault WHEN row_no > first_row_no THEN 'duplicate'
            WHEN partner IS NOT NULL THEN 'reversed' ELSE 'kept' END AS status""",
        "if(fault IS NULL, if(row_no > first_row_no, first_row_no, partner), NULL) AS related_row_no",
        *(f"raw_{name}" for name in _PAYMENT_KEY),
        "probability",
    )


def build_account_id_lookup(accounts: DataFrame) -> DataFrame:
    """Map full ids and unambiguous truncated ids (``spelling``) to the canonical account id (``known_id``)."""
    id_variants_sql = f"inline(array(struct(account_id AS spelling), struct(left(account_id, {_SHORT_ID_LENGTH}) AS spelling)))"
    exact_match_sql = "max(if(spelling = account_id, account_id, NULL))"
    unique_match_sql = "if(min(account_id) = max(account_id), min(account_id), NULL)"
    ids_by_variant = accounts.selectExpr("account_id", id_variants_sql).groupBy(
        "spelling"
    )
    return ids_by_variant.agg(
        F.expr(f"coalesce({exact_match_sql}, {unique_match_sql}) AS known_id")
    ).filter("known_id IS NOT NULL")


def write_clean_ledger(classified: DataFrame, folder: Location) -> None:
    """Write the ``clean_ledger`` and ``set_aside`` CSV tables, overwriting any previous output."""
    classified = materialize(classified)
    tables = {
        CLEAN_LEDGER: classified.filter("status = 'kept'").select(
            "row_no", *_PAYMENT_KEY
        ),
        SET_ASIDE: classified.filter("status != 'kept'"),
    }
    run_concurrently(
        folder.spark, lambda name: write_csv_table(tables[name], folder / name), tables
    )


def read_statuses(folder: Location) -> DataFrame:
    """Read and union both output tables, omitting the raw value columns."""
    clean_rows = read_csv_table(folder / CLEAN_LEDGER).withColumn(
        "status", F.lit("kept")
    )
    excluded_rows = read_csv_table(folder / SET_ASIDE).select(
        *clean_rows.columns, "related_row_no"
    )
    return clean_rows.unionByName(excluded_rows, allowMissingColumns=True)


def _with_row_errors(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Parse opportunities, resolve their account ids and record row-level validation errors in ``fault``."""
    ledger = parse_ledger(
        opportunities.withColumns({f"raw_{name}": F.col(name) for name in _PAYMENT_KEY})
    )
    id_lookup = materialize(
        build_account_id_lookup(accounts).withColumnRenamed("spelling", "account_id")
    )
    joined = lookup_join(ledger, id_lookup, "account_id", spread_by="hash(row_no)")
    row_error = (
        F.when(F.expr("close_date IS NULL OR amount IS NULL OR amount = 0"), "unusable")
        .when(F.isnull("known_id"), "no_account")
        .when(~is_closed(), "open")
    )
    resolved = joined.withColumns(
        {"account_id": F.coalesce("known_id", "account_id"), "fault": row_error}
    )
    return resolved.drop("known_id", "year", "month")


def _match_refunds_to_gifts(payments: DataFrame) -> DataFrame:
    """Add ``partner``, pairing each refund with the account's latest unmatched gift of the same amount (LIFO).

    A running count (+1 per gift, -1 per refund) tracks depth, as in bracket matching. Each refund pairs with the
    preceding gift at the same depth, so no stack is needed. A window partition holds at most two rows per calendar
    day, regardless of account size.
    """
    is_gift = F.col("amount") > 0
    partition_cols = ("account_id", "size")
    order_cols = ("close_date", F.desc("amount"))
    running_count = F.sum(F.when(is_gift, 1).otherwise(-1)).over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    depth = F.when(is_gift, running_count).otherwise(running_count + 1)
    payments_with_depth = payments.withColumn("size", F.abs("amount")).withColumn(
        "step", depth
    )
    depth_window = Window.partitionBy(*partition_cols, "step").orderBy(*order_cols)
    matched_row_no = F.when(
        is_gift, F.lead("first_row_no").over(depth_window)
    ).otherwise(F.lag("first_row_no").over(depth_window))
    return payments_with_depth.select(
        *payments.columns, matched_row_no.alias("partner")
    )
