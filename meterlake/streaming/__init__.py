"""The lake's jobs as Structured Streaming queries.

Readings can arrive days late, so no job uses a watermark and late data is never dropped.
Unbounded state is therefore kept in date-partitioned tables, and each micro-batch reads only the
partitions it affects. Only fixed-size per-key state is kept in Spark's state store.

Every job is a function that returns a writer for :func:`meterlake.streaming.runner.run`. Writes
are idempotent, so a micro-batch can be retried after a failure. A job's tables are tied to its
checkpoint: to start over, use both new tables and a new checkpoint.
"""
