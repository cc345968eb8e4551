"""Structured Streaming jobs that incrementally update database tables.

Rows may arrive weeks late and must still be included, so no watermark could safely evict state. The
jobs therefore do not use Spark's state store: each micro-batch is reduced to one row per key and
merged into the stored table exactly once, writing only the rows for those keys.

Each job returns its running ``StreamingQuery``. By default it processes all available data and
stops; given an ``interval`` such as '1 minute', it keeps running. A restarted job resumes from its
checkpoint.
"""
