"""Prepare text corpora for training language models: filter, deduplicate, mix, count and pack them.

Nothing else in the library depends on this package.
"""
