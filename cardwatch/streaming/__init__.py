"""Structured Streaming versions of ingestion, the fraud rules and the running counts.

Transaction files are read as a file stream (each file once, tracked by the
checkpoint). Row-level rules are stream-static joins into an exactly-once file
sink; running aggregates are watermarked streaming aggregations; the sequence
rules recompute the event days a micro-batch can affect from the fact store.
"""
