"""DataFrame-to-DataFrame transformations.

Operators handle two kinds of groups. A history with one row per date is bounded by the calendar
regardless of data volume, so it is safe to sort in a window or collect into an array. Messages per
series and positions per portfolio or curve are unbounded, so they are always processed with partial
aggregation, salting or range partitioning.
"""
