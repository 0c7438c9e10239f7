"""I/O for Parquet tables, CSV extracts, incrementally updated tables and scratch storage."""
