"""Operators that prepare a text corpus for training language models.

They take DataFrames with a 64-bit ``doc_id`` and a ``text`` column and ignore all other columns, regardless of name.
Nothing else in the library depends on this package.
"""
