"""Text corpus preparation for language model training: filtering, deduplication, scoring, packing and archives.

Operators take a DataFrame with ``doc_id`` and ``text`` columns, and ``jobs`` applies them to a directory of
tables. Nothing else in the library depends on this package.
"""
