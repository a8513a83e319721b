"""Prepare text corpora for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, null text is treated as empty, each input row is a separate document, text is never truncated, empty
input produces empty output, and extra columns are ignored regardless of their names.

Nothing else in the library depends on this package.
"""
