"""Prepare text corpora for training language models: filter, deduplicate, redact and pack.

Operators are functions from DataFrames to DataFrames. Those that judge each row alone return the
input with their columns added, replacing input columns of the same name. Those that compare rows
return the id and their own columns only.
"""
