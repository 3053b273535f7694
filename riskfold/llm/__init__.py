"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Operators take DataFrames. Documents have a bigint ``doc_id`` and a string ``text``; null text is
treated as empty. Reporting operators read only those two columns. Filtering operators return all
input columns unchanged, regardless of their names.
"""
