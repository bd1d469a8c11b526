"""Prepare a text corpus for LLM training: filtering, scanning, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. `queries` applies each operator with its standard parameters.
"""
