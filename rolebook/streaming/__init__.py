"""Structured Streaming versions of the change jobs.

Every stream reads a feed folder with a fixed schema and processes it with
``foreachBatch``.  A micro-batch takes waiting files up to a total size and
first lands their rows under ``landed/batch=<id>``, sorted by hash bucket of the key where the job
re-reads history, then recomputes the result only for the keys the batch
touched (reading back only the buckets it touched) and writes those rows under
``result/batch=<id>``.  A batch replayed after a restart rewrites exactly its
own two folders, which is what makes the replay idempotent.  The
current result is, per key, the row from the highest batch.  The streaming
checkpoint records which batches are committed, so a stopped query resumes at
the next batch without losing or repeating a row.
"""
