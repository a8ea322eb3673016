"""Structured Streaming jobs that keep results current as records land.

Each job reads a landing folder of Parquet files (flight loads, trip
requests or archive rows) in arrival order and maintains a result that,
once everything has arrived, equals the batch job of the same name.  The
stream's checkpoint plus idempotent writes per micro-batch give
exactly-once results across stops and restarts."""
