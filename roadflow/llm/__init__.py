"""Preparing training data for language models: search, filtering, deduplication, mixing and packing.

Each module holds one operator of DataFrames with its own general interface;
``jobs`` applies them to the tables of a data folder.  Nothing else in
``roadflow`` imports this package.
"""
