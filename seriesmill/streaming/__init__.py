"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive weeks late and must not be dropped, so no watermark could safely expire state.
Jobs therefore persist their state in tables rather than in the executors' state store. Each
micro-batch is pre-aggregated before the shuffle and then merged into those tables; a stateful deduplication
or join would instead send all rows for a hot key to one task.

Spark replays interrupted micro-batches. Every merge is idempotent, even if only some of its writes
completed, so each input row takes effect exactly once.
"""
