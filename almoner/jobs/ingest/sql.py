"""DuckDB SQL equivalents of validation and ingestion. Queries expect views named after the input tables."""

from almoner.functions.csv_text import MISSING_VALUE_TOKENS
from almoner.sources.entities import REQUIRED_FIELDS

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^,"\r\n]*'

_REQUIRED_COLUMNS_SQL = ", ".join(
    f"('{analysis}', '{entity.name}', '{field.name}', '{field.header}', {list(field.accepted_headers)})"
    for analysis, entities in REQUIRED_FIELDS.items()
    for entity, fields in entities.items()
    for field in fields
)


def null_if_missing_sql(expr: str) -> str:
    """Return SQL that converts missing-value tokens to null, as a round trip through a CSV extract does."""
    return f"if({expr} IN {MISSING_VALUE_TOKENS}, NULL, {expr})"


LINES_AND_COLUMNS_CTES = f"""
need(analysis, entity, column_name, header, accepted) AS (VALUES {_REQUIRED_COLUMNS_SQL}),
line AS (
    SELECT delivery_id, entity, line_no,
        list_transform(
            regexp_extract_all(text || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        ) AS fields
    FROM (
        SELECT *, if(line_no = 0, regexp_replace(csv_text, '^\\x{{feff}}', ''), csv_text) AS text FROM extract_lines
    )
    WHERE text != '' AND regexp_full_match(text, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*')
),
needed AS (
    SELECT delivery.delivery_id, need.*, file.entity IS NOT NULL AS delivered, len(line.fields) AS n_fields,
        list_position(
            list_transform(line.fields, lambda f: strlen(f) = length(f) AND list_contains(accepted, lower(f))), true
        ) AS place
    FROM (SELECT DISTINCT delivery_id FROM extract_lines) delivery
    CROSS JOIN need
    LEFT JOIN (SELECT DISTINCT delivery_id, entity FROM extract_lines) file
        ON file.delivery_id = delivery.delivery_id AND file.entity = need.entity
    LEFT JOIN line ON line.delivery_id = delivery.delivery_id AND line.entity = need.entity AND line_no = 0
)"""

VALIDATE_EXTRACTS = f"""
WITH {LINES_AND_COLUMNS_CTES},
checked AS (
    SELECT delivery_id, analysis, entity,
        CASE WHEN NOT bool_and(delivered) THEN 'missing_file' WHEN count(n_fields) = 0 THEN 'unreadable'
            WHEN count(place) < count(*) THEN 'missing_columns' ELSE 'ok' END AS status,
        string_agg(header, ', ' ORDER BY header) FILTER (n_fields > 0 AND place IS NULL) AS missing_columns
    FROM needed GROUP BY delivery_id, analysis, entity
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY delivery_id, analysis) AS can_run FROM checked"""

INGEST_EXTRACTS = f"""
WITH {LINES_AND_COLUMNS_CTES},
loaded AS (
    SELECT DISTINCT delivery_id, entity, column_name, place, n_fields FROM needed
    QUALIFY bool_and(place IS NOT NULL) OVER (PARTITION BY delivery_id, entity)
)
SELECT delivery_id, entity, line_no, column_name, {null_if_missing_sql("fields[place]")} AS value
FROM line JOIN loaded USING (delivery_id, entity) WHERE line_no > 0 AND len(fields) <= n_fields"""

CSV_EXTRACT_SCAN = f"""
SELECT {null_if_missing_sql("contact_id")} AS contact_id, {null_if_missing_sql("gender")} AS gender, last_gift_date,
    total_gifts, {null_if_missing_sql("quality_note")} AS quality_note
FROM contacts"""
