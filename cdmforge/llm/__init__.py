"""Operators for preparing text corpora: filtering, deduplication, mixing, tokens, search and chat data.

Each operator takes DataFrames and column names and returns a DataFrame. ``queries`` applies them to the
tables of a corpus folder. Nothing else in the package depends on this one.
"""
