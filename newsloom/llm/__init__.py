"""Corpus preparation for language model training: filtering, deduplication, tokenization, packing and search.

Text operators read the ``doc_id`` and ``text`` columns. Annotation operators keep every row and add
result columns, replacing any input columns with the same names. Filter and rewrite operators
preserve the input columns, regardless of their names. Empty input produces empty output,
and texts are never truncated.
"""
