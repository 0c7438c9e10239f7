"""Batch jobs that write output: the full report, extract ingestion and incremental table updates."""
