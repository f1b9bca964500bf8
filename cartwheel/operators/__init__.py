"""Operators Spark has no single built-in for, composed from DataFrame steps.

- ``ranking``: top-k reports and an exact "first n rows in order" for n too
  large for one task.
- ``quantiles``: exact grouped medians from value counts.
- ``graph``: connected components by alternating large-star / small-star.
- ``baskets``: distinct baskets and co-occurring item pairs.
"""
