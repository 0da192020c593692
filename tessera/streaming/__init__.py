"""Structured Streaming variants of the bronze ingest, the silver load and the
run-status view.

Each stream reads its source table as a file stream under the declared
schema, processes micro-batches with ``foreachBatch`` (or a stateful
aggregation) and keeps its progress in a checkpoint folder below the
session's shared folder, so a restarted stream resumes where it stopped.
Batch writes are tagged with the batch id: replaying a batch after a crash
rewrites the same generation instead of adding rows twice.
"""
