"""Preparation of language-model training data: quality, duplicates, tokens, packing, archives, shards.

Each module holds one operator on DataFrames; ``queries`` applies them to the tables of a folder.
"""
