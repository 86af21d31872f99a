"""Structured Streaming versions of ingest, upsert, refresh and window jobs.

Every sink is written from ``foreachBatch`` into a folder partitioned by
``batch_id`` with dynamic partition overwrite.  A micro-batch that is replayed
after a failure (same batch id, same input offsets from the checkpoint)
replaces its own output instead of adding a copy, so restarts neither lose
nor repeat rows.
"""
