"""Operators that prepare a text corpus for training language models.

They take and return DataFrames, and use the library's general helpers for scratch tables, joins and graphs. Nothing
else in the library depends on them.
"""
