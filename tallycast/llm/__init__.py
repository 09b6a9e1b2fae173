"""Operators that prepare text for training language models: extract, filter, deduplicate, mix and format.

A document table has at least the columns ``doc_id`` (an integer) and ``text``. Nothing else in the
library depends on this package.
"""
