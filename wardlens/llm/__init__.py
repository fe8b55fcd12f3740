"""Preparation of language-model training text: rules, deduplication, mixing, tokens and search.

Each module holds one operator over DataFrames and the job that applies it to
the tables of a data folder. Nothing else in the library imports this package.
"""
