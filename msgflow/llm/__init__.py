"""Prepare text corpora for language-model training: score, filter, deduplicate and tokenize.

Nothing else in the library depends on this package.
"""
