"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters, and a ``run_*`` function that applies it to a whole input
table with production settings.
"""
