"""roadpulse: road-traffic telemetry analytics on Spark.

The package ingests per-vehicle and per-lane readings of a traffic simulation,
decides which vehicles to stop for speeding and which lanes to close for
congestion, exports the readings as search documents, and offers a set of
traffic analytics over the same logs, in batch and as Structured Streaming
jobs.  Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["schemas", "session"]
