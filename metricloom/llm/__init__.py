"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and packing.

Nothing else in the library depends on this package.
"""
