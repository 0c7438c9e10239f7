"""DuckDB SQL equivalents of the incremental jobs. Queries expect views named after the input tables."""

CONTACT_UPSERT = """
SELECT contact_id, gender, last_gift_date, total_gifts, modified_at FROM contact_updates
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY modified_at DESC, update_no DESC) = 1
    AND NOT is_deleted
UNION ALL
SELECT contact_id, gender, last_gift_date, total_gifts, NULL
FROM contacts ANTI JOIN contact_updates USING (contact_id)"""
