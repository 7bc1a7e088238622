"""Structured Streaming jobs that update tables as responses and corrections arrive.

Price corrections arrive weeks late, so no watermark is safe, and without one the state store grows
unbounded. These jobs keep their state in partitioned tables instead. Every micro-batch is merged
idempotently, so restarting from the checkpoint causes neither data loss nor duplicates.
"""
