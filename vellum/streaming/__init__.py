"""Structured Streaming forms of the upsert, classification and counting jobs.

Every stream keeps its per-key state in Spark's state store (checkpointed, restartable)
and writes each micro-batch's changed rows to a warehouse table partitioned by batch id.
A replayed batch replaces its own partition, so restarts never double a row; readers take
the newest batch's row per key.
"""
