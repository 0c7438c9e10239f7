"""Audit row counts before and after each join, and list distinct categorical values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.arithmetic import sum_or_zero
from almoner.plans.campaigns.events import (
    ENRICHED_COLUMNS,
    count_events_per_contact,
    count_events_per_persona,
)
from almoner.plans.churches.accounts import matched_opportunities
from almoner.plans.gifts.ledger import closed_opportunities
from almoner.sources.scratch import materialize


def join_audit(
    events: DataFrame,
    campaigns: DataFrame,
    contacts: DataFrame,
    personas: DataFrame,
    ledger: DataFrame,
    clean_accounts: DataFrame,
) -> DataFrame:
    """Return ``stage, n_rows, n_cols, is_empty`` for the inputs and outputs of the email and church joins.

    Inputs are counted separately, so fan-out from a duplicate join key shows up as a count mismatch. Downstream
    stages of each join chain are counted together, so events and gifts are each joined only once.
    """
    personas = materialize(personas)
    tables = {
        "email_events": events,
        "closed_opportunities": closed_opportunities(ledger),
        "campaigns": campaigns,
        "contacts": contacts,
        "assign_personas": personas,
        "clean_accounts": clean_accounts,
    }
    stage_counts = [
        _count_stages(df, {stage: (F.count("*"), len(df.columns))})
        for stage, df in tables.items()
    ]

    per_contact = materialize(count_events_per_contact(events, campaigns, contacts))
    n_cols = len(ENRICHED_COLUMNS)
    stage_counts.append(
        _count_stages(
            per_contact, {"enrich_email_events": (sum_or_zero("n_events"), n_cols)}
        )
    )
    persona_stages = {
        "events_with_personas": (sum_or_zero("n_events"), n_cols + 1),
        "opened_events": (sum_or_zero("opens"), n_cols + 1),
    }
    stage_counts.append(
        _count_stages(count_events_per_persona(per_contact, personas), persona_stages)
    )

    matched = matched_opportunities(ledger, clean_accounts)
    church_stages = {
        "matched_opportunities": (F.count("*"), len(matched.columns)),
        "closed_gifts": (F.count("close_date"), len(matched.columns)),
    }
    stage_counts.append(_count_stages(matched, church_stages))
    return reduce(DataFrame.union, stage_counts).withColumn(
        "is_empty", F.col("n_rows") == 0
    )


def _count_stages(df: DataFrame, stages: Mapping[str, tuple[Column, int]]) -> DataFrame:
    counts = (
        F.struct(
            F.lit(stage).alias("stage"),
            n_rows.alias("n_rows"),
            F.lit(n_cols).alias("n_cols"),
        )
        for stage, (n_rows, n_cols) in stages.items()
    )
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def distinct_values(**tables_by_column: DataFrame) -> DataFrame:
    """Return ``column_name, value`` rows with the distinct values, including null, of each named column."""
    distinct_dfs = (
        df.select(name)
        .distinct()
        .selectExpr(f"'{name}' AS column_name", f"CAST({name} AS STRING) AS value")
        for name, df in tables_by_column.items()
    )
    return reduce(DataFrame.union, distinct_dfs)
