"""Structured Streaming versions of the jobs.

Every job takes a streaming DataFrame (a file or message-bus source in
production), an output folder and a checkpoint folder, and returns the
started ``StreamingQuery``.  Results are written with idempotent per-batch
writes (``foreachBatch`` into ``batch_id=N`` folders, overwritten when Spark
replays a batch after a failure) or with Spark's exactly-once file sink, so
a job stopped at any point and restarted from its checkpoint neither loses
nor double-counts input.  ``read_*`` functions turn the output folders into
the current result.
"""
