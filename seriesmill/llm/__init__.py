"""Operators that prepare a text corpus for training. Nothing else in the library depends on this package.

A corpus is a DataFrame with `doc_id` (bigint) and `text` columns, both of which may contain duplicates and
nulls. Reports return `doc_id` and their own output columns, and the `drop_*` filters return the retained rows
unchanged, so extra input columns never cause name collisions.
"""
