"""DuckDB SQL equivalents of the report tables, as of 2024. Queries expect views named after the input tables."""

from collections.abc import Iterable

from almoner.jobs.ingest.sql import null_if_missing_sql
from almoner.plans.campaigns import sql as campaigns
from almoner.plans.churches import sql as churches
from almoner.plans.donors import sql as donors
from almoner.sources.entities import ENTITIES, Entity

OUTPUT_ROWS = {
    "donor_values": donors.DONOR_VALUES,
    "donor_quantiles": donors.DONOR_QUANTILES,
    "potential_donors": donors.POTENTIAL_DONORS,
    "accounts_with_personas": donors.ACCOUNTS_WITH_PERSONAS,
    "address_distribution": donors.ADDRESS_DISTRIBUTION,
    "donor_histograms": donors.DONOR_HISTOGRAMS,
    "persona_summary": donors.PERSONA_SUMMARY,
    "donor_leaderboard": donors.DONOR_LEADERBOARD,
    "top_campaigns_per_activity": campaigns.TOP_CAMPAIGNS_PER_ACTIVITY,
    "top_campaigns_per_category": campaigns.TOP_CAMPAIGNS_PER_CATEGORY,
    "top_campaigns_by_count": campaigns.TOP_CAMPAIGNS_BY_COUNT,
    "gender_engagement": campaigns.GENDER_ENGAGEMENT,
    "campaign_summary": campaigns.CAMPAIGN_SUMMARY,
    "campaign_gifts_7d": campaigns.CAMPAIGN_GIFTS_7D,
    "opens_by_persona": campaigns.OPENS_BY_PERSONA,
    "donors_gained": churches.DONORS_GAINED_PER_YEAR,
    "amount_by_year": churches.CLOSED_AMOUNT_BY_YEAR,
    "amount_by_month": churches.CLOSED_AMOUNT_BY_MONTH,
}


def over_extracts(sql: str, entities: Iterable[Entity] = ENTITIES) -> str:
    """Wrap ``sql`` in CTEs that convert the entities' missing-value tokens to null, as reading a CSV extract does."""
    ctes = []
    for entity in entities:
        exprs = ", ".join(
            f"{null_if_missing_sql(f.name)} AS {f.name}"
            for f in entity.fields
            if f.type == "string"
        )
        ctes.append(
            f"{entity.name} AS (SELECT * REPLACE ({exprs}) FROM main.{entity.name})"
        )
    return f"WITH {', '.join(ctes)} SELECT * FROM ({sql})"
