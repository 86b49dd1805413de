"""Text corpus preparation for language model training: archiving, cleaning, deduplication, search and packing.

Operators take DataFrames of documents with an integer `doc_id` column and a `text` column. Nothing else in the
library depends on this package.
"""
