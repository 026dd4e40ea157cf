"""Structured Streaming jobs that update stored tables incrementally.

Quotes can be restated months late and no message may be dropped, so a watermark could never evict
data from Spark's state store. Each job instead reduces a micro-batch and merges it into Parquet
tables, where historical data needs no processing until a late-arriving message affects it.
"""
