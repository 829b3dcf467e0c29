"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame, an output path and a checkpoint location (``progress``), and
returns the running query. With an ``interval`` it runs until stopped; without one it processes the available data
and terminates.

Events can arrive days late and must not be dropped. A watermark would drop them, and state without a watermark
would grow unbounded. Event-time jobs therefore keep their state in the output table: each micro-batch either
adds its own partial aggregates or overwrites only the affected partitions. Writes are idempotent, so a batch
replayed after a restart is applied exactly once.
"""
