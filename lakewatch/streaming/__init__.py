"""Structured Streaming jobs: exactly-once loads, alerts and windowed counts.

Every job reads closed files as they land, keeps its progress in a checkpoint and
writes through ``foreachBatch`` with writes keyed by the micro-batch id, so a batch
that is replayed after a failure replaces its own output instead of adding to it.
Positions already processed live in a table rather than in executor memory, so the
de-duplication state grows with storage, not with a task's heap.
"""
