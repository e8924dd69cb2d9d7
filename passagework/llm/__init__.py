"""Corpus preparation for language model training: extract, filter, deduplicate, tokenize, pack.

Nothing else in the library depends on this package.
"""
