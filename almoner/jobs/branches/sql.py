"""DuckDB SQL for one branch office's metrics as of 2024. Runs the charity-wide queries on a single delivery."""

from almoner.jobs.ingest.sql import (
    LINES_AND_COLUMNS_CTES,
    VALIDATE_EXTRACTS,
    null_if_missing_sql,
)
from almoner.plans.campaigns.sql import OPENS_BY_PERSONA, TOP_OPENED_CAMPAIGNS
from almoner.plans.churches.sql import CHURCH_SERIES
from almoner.plans.donors.sql import PERSONA_SUMMARY
from almoner.sources.entities import ENTITIES, Entity


def _delivered_table_sql(entity: Entity) -> str:
    columns = ", ".join(
        f"TRY_CAST(max({null_if_missing_sql('fields[place]')}) FILTER (column_name = '{field.name}')"
        f" AS {field.type.removesuffix('_ntz')}) AS {field.name}"
        for field in entity.fields
    )
    return f"""
    WITH {LINES_AND_COLUMNS_CTES} SELECT delivery_id, {columns} FROM line JOIN needed USING (delivery_id, entity)
    WHERE entity = '{entity.name}' AND line_no > 0 AND len(fields) <= n_fields GROUP BY delivery_id, line_no"""


# Queries on ``extract_lines``: each table's records across all deliveries, and the runnable analyses per delivery.
DELIVERED_TABLES = {
    **{entity.name: _delivered_table_sql(entity) for entity in ENTITIES},
    "valid": f"SELECT DISTINCT delivery_id, analysis FROM ({VALIDATE_EXTRACTS}) WHERE can_run",
}

# Expects the tables in ``DELIVERED_TABLES``, filtered to a single delivery.
BRANCH_FIGURES = f"""
SELECT figure, item, value::DECIMAL(28,2) AS value, church_value::DECIMAL(28,2) AS church_value
FROM (
    SELECT 'church' AS analysis, series AS figure, period::VARCHAR AS item, total AS value, church AS church_value
    FROM ({CHURCH_SERIES})
    UNION ALL SELECT 'persona', 'persona_donors', persona, account_count, NULL FROM ({PERSONA_SUMMARY})
    UNION ALL SELECT 'persona', 'persona_amount', persona, total_amount, NULL FROM ({PERSONA_SUMMARY})
    UNION ALL SELECT 'campaign', 'campaign_opens', campaign_id, opens, NULL FROM ({TOP_OPENED_CAMPAIGNS})
    UNION ALL SELECT 'campaign', 'persona_opens', persona, opens, NULL FROM ({OPENS_BY_PERSONA})
    WHERE 'persona' IN (SELECT analysis FROM valid)
) SEMI JOIN valid USING (analysis)"""
