"""Preparing text corpora for language-model training: deduplication, filtering, tokens and shards.

Every operator takes DataFrames and column names and returns a DataFrame. Null texts count as
empty ones, empty tables give empty results, and columns an operator does not name are ignored.
"""
