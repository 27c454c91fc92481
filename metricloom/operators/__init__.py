"""Reusable DataFrame-to-DataFrame transformations, independent of storage paths and scheduling.

Conventions: intervals are half-open, null users are not counted as users, missing labels become ``'unknown'``,
undefined metrics are null, and every selection of a first, last or best row uses a unique tie-breaker.
"""
