"""Structured Streaming jobs over directories of incoming Parquet files.

Each job stores its tables and checkpoints in an ``output`` directory, and its ``start`` method returns a
``RunningJob``. Restarting with the same directory resumes from the last checkpoint, and micro-batches that
Spark replays after a failure are processed idempotently.
"""
