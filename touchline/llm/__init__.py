"""Operators for preparing large text corpora for language-model training.

Each module holds one operator: near and exact deduplication, repeated
passages, vector search, tokenisation and token files, packing, sharding,
language-model scoring and toxicity. They take and return DataFrames;
``queries`` applies each to a folder of tables.
"""
