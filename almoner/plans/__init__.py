"""Analyses, with one package per subject area.

Each package contains DataFrame transformations. Its ``queries`` module applies them to a directory of
Parquet tables, and its ``sql`` module provides equivalent DuckDB SQL as a reference for the tests.
"""
