"""Operators for preparing text corpora: search, de-duplication, tokens, scoring and packing.

Each module holds one operator that takes and returns DataFrames.  ``jobs``
applies them to the tables of a data folder.
"""
