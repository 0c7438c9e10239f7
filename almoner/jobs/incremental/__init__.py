"""Stored tables that are updated incrementally from change batches, without reprocessing history."""
