"""Compute persona, campaign and church metrics for all deliveries in one job.

Every key includes the delivery id, so thresholds, ranks, ranges and joins are scoped to a single delivery.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.arithmetic import MONEY_TOTAL_TYPE
from almoner.jobs.concurrency import run_concurrently
from almoner.jobs.ingest.records import entity_rows, detect_file_layouts, parse_records
from almoner.jobs.ingest.validation import FILE_KEY, OK, validate_deliveries
from almoner.operators.ranking import top_k
from almoner.operators.sharing import add_pushdown_barrier
from almoner.plans.campaigns.events import OPENED, has_activity
from almoner.plans.churches import series
from almoner.plans.churches.accounts import first_gift_year, flag_churches
from almoner.plans.donors.personas import (
    SEGMENTATION_MEASURES,
    assign_personas_by_group,
    donor_measures,
)
from almoner.plans.gifts.ledger import closed_opportunities, parse_ledger
from almoner.sources.csv_tables import write_csv_table
from almoner.sources.entities import (
    ACCOUNTS,
    CAMPAIGNS,
    CONTACTS,
    EMAIL_EVENTS,
    OPPORTUNITIES,
)
from almoner.sources.locations import Location
from almoner.sources.scratch import materialize

FIGURES = "figures"
DONORS = "donors"
SKIPPED = "skipped_analyses"

_BRANCH_KEY = "delivery_id"
_TOP_CAMPAIGNS = 10


def write_branch_reports(lines: DataFrame, folder: Location, as_of_year: int) -> None:
    """Write the ``figures``, ``donors`` and ``skipped_analyses`` CSV tables, overwriting any previous output.

    An analysis is skipped only for deliveries that are missing a file or column it directly requires.
    """
    validation = materialize(validate_deliveries(lines))
    valid_layouts = (
        detect_file_layouts(lines)
        .join(validation.filter("can_run"), FILE_KEY, "semi")
        .withColumn("status", F.lit(OK))
    )
    records = materialize(
        parse_records(lines, valid_layouts).sortWithinPartitions("entity")
    )

    def filter_valid_deliveries(df: DataFrame, analysis: str) -> DataFrame:
        return df.join(
            validation.filter(F.col("can_run") & (F.col("analysis") == analysis)),
            _BRANCH_KEY,
            "semi",
        )

    ledger = parse_ledger(entity_rows(records, OPPORTUNITIES))
    donors = materialize(
        _donors(filter_valid_deliveries(ledger, "persona"), as_of_year)
    )
    figures = _union_figures(
        _persona_figures(donors),
        filter_valid_deliveries(_campaign_figures(records, donors), "campaign"),
        filter_valid_deliveries(
            _church_figures(entity_rows(records, ACCOUNTS), ledger, as_of_year),
            "church",
        ),
    )
    failures = (
        validation.filter(F.col("status") != OK)
        .withColumnRenamed("status", "reason")
        .drop("can_run")
    )
    tables = {FIGURES: figures, DONORS: donors, SKIPPED: failures}
    run_concurrently(
        folder.spark, lambda name: write_csv_table(tables[name], folder / name), tables
    )


def _donors(ledger: DataFrame, as_of_year: int) -> DataFrame:
    """Assign personas per delivery, using a composite key because account ids are only unique within a delivery."""
    keyed_ledger = ledger.filter("account_id IS NOT NULL").withColumn(
        "account_id", F.struct(_BRANCH_KEY, "account_id")
    )
    measures = donor_measures(keyed_ledger, as_of_year).select(
        "account_id.*", *SEGMENTATION_MEASURES
    )
    return assign_personas_by_group(measures, _BRANCH_KEY)


def _persona_figures(donors: DataFrame) -> DataFrame:
    totals = add_pushdown_barrier(
        donors.groupBy(_BRANCH_KEY, "persona").agg(
            F.count("*").alias("n"), F.sum("amount_total").alias("sum")
        )
    )
    return _union_figures(
        _select_figure(totals, "persona_donors", "persona", "n"),
        _select_figure(totals, "persona_amount", "persona", "sum"),
    )


def _campaign_figures(records: DataFrame, donors: DataFrame) -> DataFrame:
    """Count opens for the top campaigns and for each persona.

    Duplicate contacts and campaigns multiply their matching opens. Counts are scaled to avoid join fan-out.
    """
    contact_key = [_BRANCH_KEY, "contact_id"]
    campaign_key = [_BRANCH_KEY, "campaign_id", "campaign_name"]
    total_opens = F.sum("opens").alias("opens")

    def scale_by_match_count(
        opens: DataFrame, dimension: DataFrame, join_key: list[str]
    ) -> DataFrame:
        joined = opens.join(dimension.groupBy(*join_key).count(), join_key, "left")
        return joined.withColumn("opens", F.expr("opens * coalesce(count, 1)")).drop(
            "count"
        )

    open_events = entity_rows(records, EMAIL_EVENTS).filter(has_activity(OPENED))
    opens = open_events.groupBy(*campaign_key, "contact_id").agg(
        F.count("*").alias("opens")
    )
    opens = scale_by_match_count(opens, entity_rows(records, CONTACTS), contact_key)
    opens = opens.join(
        donors.withColumnRenamed("account_id", "contact_id"), contact_key, "left"
    )
    opens = opens.groupBy(*campaign_key, "persona").agg(total_opens)
    opens = add_pushdown_barrier(
        scale_by_match_count(opens, entity_rows(records, CAMPAIGNS), campaign_key)
    )

    def sum_opens_by(group_col: str) -> DataFrame:
        return (
            opens.dropna(subset=group_col)
            .groupBy(_BRANCH_KEY, group_col)
            .agg(total_opens)
        )

    top_campaigns = top_k(
        sum_opens_by("campaign_id"),
        _TOP_CAMPAIGNS,
        [F.desc("opens"), "campaign_id"],
        per=[_BRANCH_KEY],
    )
    return _union_figures(
        _select_figure(top_campaigns, "campaign_opens", "campaign_id", "opens"),
        _select_figure(sum_opens_by("persona"), "persona_opens", "persona", "opens"),
    )


def _church_figures(
    accounts: DataFrame, ledger: DataFrame, as_of_year: int
) -> DataFrame:
    account_key = [_BRANCH_KEY, "account_id"]
    group_cols = [_BRANCH_KEY]
    valid_accounts = (
        flag_churches(accounts)
        .withColumn("first_gift_year", first_gift_year())
        .dropna(subset="first_gift_year")
    )
    closed_by_month = (
        closed_opportunities(ledger)
        .filter("year IS NOT NULL")
        .groupBy(*account_key, "year", "month")
    )
    monthly_totals = add_pushdown_barrier(
        closed_by_month.agg(F.sum("amount").alias("amount"))
        .join(valid_accounts.groupBy(*account_key, "is_church").count(), account_key)
        .withColumn("amount", F.expr("amount * count"))
        .groupBy(_BRANCH_KEY, "year", "month")
        .agg(*series.segment_sums())
    )
    return _union_figures(
        _select_figure(
            series.donors_gained_per_year(valid_accounts, group_cols),
            "donors_gained",
            "year",
            "total",
            "church",
        ),
        _select_figure(
            series.amount_by_year(monthly_totals, group_cols),
            "amount_by_year",
            "year",
            "total",
            "church",
        ),
        _select_figure(
            series.amount_by_month(monthly_totals, as_of_year, per=group_cols),
            "amount_by_month",
            "month",
            "total",
            "church",
        ),
    )


def _select_figure(
    df: DataFrame, name: str, item_col: str, value_col: str, church_col: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        _BRANCH_KEY,
        f"'{name}' AS figure",
        f"CAST({item_col} AS STRING) AS item",
        f"CAST({value_col} AS {MONEY_TOTAL_TYPE}) AS value",
        f"CAST({church_col} AS {MONEY_TOTAL_TYPE}) AS church_value",
    )


def _union_figures(*figures: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, figures)
