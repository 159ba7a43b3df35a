"""Preparation of language-model training data: extraction, cleaning,
near-duplicate and leak removal, token counts and packing.

Every module holds one operator, a function from DataFrames to DataFrames,
and below it the job that applies the operator to the corpus tables.
"""
