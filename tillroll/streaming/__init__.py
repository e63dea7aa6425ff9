"""Structured Streaming jobs: topic ingest, file ingest and running metrics.

Every job writes through ``foreachBatch`` into partitions named after the
micro-batch (``batch=<run>-<epoch>``), overwriting that partition.  A batch
that Spark retries after a failure therefore replaces its own earlier output
instead of adding to it, and the checkpoint makes a restarted query skip
what it already committed.  No job uses an event-time watermark: purchases
and sales lines may arrive months late and are still counted.
"""
