"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the thin query that
applies it to the `documents` or `pages` table.  Nothing outside this package
depends on it.
"""
