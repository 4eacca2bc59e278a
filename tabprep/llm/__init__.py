"""Preparation of text corpora for language-model training: filtering, deduplication, redaction and encoding.

Operators take document DataFrames with ``doc_id`` and ``text`` columns. Null text is treated as empty. Operators
that add columns overwrite existing columns of the same name and preserve the rest.
"""
