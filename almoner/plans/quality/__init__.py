"""Data quality checks on the exports: rows dropped, nulled or duplicated downstream, and categorical drift."""
