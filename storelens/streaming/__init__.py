"""Structured Streaming versions of the incremental reports.

Streams read Parquet files as they land in a folder. Aggregating streams run in
update mode: each micro-batch emits the keys whose totals changed, and
``foreachBatch`` writes them as the batch's partition of a ``BatchTable``.
Together with the stream checkpoint (offsets and aggregation state) this makes
restarts exactly-once: a replayed micro-batch overwrites its own partition.
No watermark is set, so late lines always update their own key.
"""
