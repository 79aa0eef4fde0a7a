"""Operators for preparing text corpora: quality, duplicates, mixing, tokens, search.

Each module holds one operator over any DataFrame with the named columns,
and a job that applies it to a folder of Parquet tables.
"""
