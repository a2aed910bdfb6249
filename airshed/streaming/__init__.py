"""Structured Streaming versions of the batch jobs.

Each function returns a configured writer: add a trigger and ``start()`` it. Checkpoints are stored
in the warehouse, next to their tables. Spark replays the last batch after a restart, so every batch
handler is idempotent. No watermark is used, because late readings are always accepted; state is
stored in tables to avoid unbounded growth of the streaming state store.
"""
