"""Preparing text corpora for language-model training: filtering, deduplication, extraction, mixing and packing.

Every module holds one operator on DataFrames and a thin query that applies it
to a whole stored table. Nothing else in the library imports this package.
"""
