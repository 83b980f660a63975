"""Structured Streaming jobs that incrementally update tables as records are ingested.

Corrections can arrive weeks late and must still be applied, so no job uses a watermark. State that grows
with the data is therefore stored in date-partitioned tables, and each micro-batch rewrites only the affected
partitions. The tables record their last batch ID, so replaying a batch after a restart is idempotent.
"""
