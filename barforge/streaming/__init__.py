"""Structured Streaming jobs.

Rows can arrive days late and must never be dropped, so no watermark could safely evict state from Spark's
state store. These jobs keep their state in partitioned tables instead, and each micro-batch is merged into the
affected partitions. Every merge is idempotent and order-independent, which together with the stream checkpoint
gives exactly-once results across replays and restarts.
"""
