"""Prepare text corpora for language model training: filtering, deduplication, search, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. The rest of the library
does not depend on this subpackage.
"""
