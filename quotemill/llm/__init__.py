"""Prepare text corpora for language-model training: filter, deduplicate, mix, format and pack.

Nothing else in the library depends on this package.
"""
