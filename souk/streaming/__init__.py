"""Structured Streaming jobs: stream ingest, replica maintenance and running counts.

Each job takes any streaming DataFrame of the right shape (a file source, Kafka, ...),
so the source and its batch limits (maxFilesPerTrigger, maxOffsetsPerTrigger) are the
caller's choice. Results are published through commit markers keyed by the micro-batch
id: a batch replayed after a restart finds its marker and is skipped, and readers only
ever see committed batches.
"""
