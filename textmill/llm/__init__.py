"""Preparation of training text: deduplication, filtering, mixing, tokens, packing, archives.

Every operator takes a DataFrame and column names and returns a DataFrame.
``queries`` applies each of them to the tables of a data folder.
"""
