"""Ingest CSV extracts into tables, from either one full export or many small branch office deliveries.

Deliveries arrive as one row per raw record: ``delivery_id, entity, line_no, csv_text``. A file is identified by
its delivery and entity, and line 0 is its header.
"""
