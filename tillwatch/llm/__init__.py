"""Text corpus preparation for language model training: filtering, deduplication, formatting and tokenization.

Operators accept and return DataFrames. Documents have an integer ``doc_id`` column and a ``text`` column. Operators
that add columns overwrite existing columns of the same name and preserve all others. Empty input produces an empty
result with the usual schema. Nothing else in the library depends on this package.
"""
