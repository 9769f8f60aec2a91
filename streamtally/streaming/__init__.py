"""Structured Streaming jobs.

Each ``start_*`` function wires a streaming DataFrame (a Kafka
subscription, landed files, or a replay of stored records) to its sink with
a checkpoint, and returns the running ``StreamingQuery``.  Sinks are
replay-safe: a micro-batch re-run after a failure rewrites its own output
partition instead of adding to it.
"""
