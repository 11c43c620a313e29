"""Corpus preprocessing for language model training: scoring, filtering, deduplication, tokenization and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. They select only the columns they need, so extra columns
never cause name collisions. Null text is treated as an empty string, and empty input produces empty output.
"""
