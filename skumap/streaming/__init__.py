"""Structured Streaming jobs over arriving listing lines.

Lines arrive as Parquet files in a source folder (``readStream`` with the
declared listing schema). Each job keeps its progress in a checkpoint folder,
so a stopped job restarts where it left off: the file source replays nothing
it has committed, de-duplication state survives the restart, and sinks are
exactly-once (the file sink's commit log) or idempotent (``foreachBatch``
writes keyed by batch id).
"""
