"""ridelake: a Spark-native pipeline for ride-hailing events.

Raw JSON events (trip stages, surge prices and driver locations) move from a
topic to a landing zone of NDJSON files, into a typed raw table (bronze), a
cleaned table (silver) and a star schema of dimensions and facts (gold), with
data-quality checks and dashboard reports on top.  Every step is a DataFrame
or Structured Streaming job so that Catalyst plans it and the cluster runs it.
"""

__all__ = ["schemas", "session"]
