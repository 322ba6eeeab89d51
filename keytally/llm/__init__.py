"""Prepare text for language model training: extraction, filtering, deduplication, mixing, tokenization.

No other part of the library imports this package. See its `README.md` for an overview.
"""
