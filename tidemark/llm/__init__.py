"""Operators that prepare a text corpus for training a language model.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. They read no other columns, so other
column names cannot collide. Null text is treated as an empty string. Each operator documents how it handles null and
duplicate ids. Nothing else in the library imports this package.
"""
