"""Operators that prepare web text, vectors and archives for training language models.

Every operator takes and returns DataFrames.  ``jobs`` applies each one to a
whole table; the remaining modules hold one operator each.
"""
