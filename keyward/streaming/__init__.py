"""Structured Streaming jobs over the request log and the authentication event stream.

Every stream reads new Parquet files of a log folder with the declared
schema, drops repeated deliveries with event-time state bounded by a
watermark, and writes through sinks that are exactly-once across stops and
restarts: either Spark's file sink with its commit log, or ``foreachBatch``
writes that overwrite the folder of their own batch id, so a replayed batch
replaces its earlier attempt instead of adding to it.
"""
