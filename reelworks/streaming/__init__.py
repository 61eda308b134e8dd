"""Structured Streaming jobs that incrementally update warehouse tables as feed files arrive.

Rows can arrive months late and must still be counted exactly once, so no job sets a watermark. Tracking every row in
Spark's state store would cause unbounded state growth, so streams use a persisted deduplication log instead. The log is
partitioned by week, and a micro-batch reads only the time ranges it touches. Reviews have no timestamp, so their log is
hash-partitioned by key.

Each micro-batch is committed atomically with its log entries and batch ID, so a restart neither loses nor duplicates
rows.
"""
