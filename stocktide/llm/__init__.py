"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and tokenization.

Every operator is a function of DataFrames that selects only the columns it needs, so extra input columns never
collide with its internal ones. Nothing outside this subpackage depends on it.
"""
