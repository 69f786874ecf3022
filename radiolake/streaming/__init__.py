"""Structured Streaming jobs that incrementally update stored tables as new data arrives.

Late data is always accepted, so a watermark could never evict state. Jobs use Spark's state store
for keyed lookups and write their results to append-only storage. Each micro-batch is committed
under its batch ID, which makes replaying a batch after a restart idempotent.

Every job takes a streaming DataFrame, usually from ``feeds.read_file_stream``, and a ``StreamRun``.
"""
