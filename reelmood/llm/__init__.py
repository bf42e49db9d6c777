"""Text corpus preparation for language-model training.

Operators take a DataFrame with at least ``doc_id`` and ``text`` columns. Operators that add columns
overwrite existing columns of the same name and preserve the rest. Unless an operator documents
otherwise, words are delimited by ASCII whitespace.
"""
