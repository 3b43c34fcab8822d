"""General-purpose DataFrame transformations.

They assume that keys may be heavily skewed. Rows are aggregated before shuffling, and windows and
broadcasts are only applied to tables whose size is bounded or has been checked.
"""
