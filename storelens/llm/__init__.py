"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents. The operators take
and return DataFrames; ``jobs`` applies them to whole tables with production
settings. Nothing outside this package depends on it.
"""
