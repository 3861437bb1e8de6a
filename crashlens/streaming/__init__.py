"""Structured Streaming jobs over folders of arriving feed files.

Every job reads new files with a declared schema, keeps its progress (and any
aggregation state) in a checkpoint folder, and writes through a sink that makes
a restart resume exactly where it stopped: the parquet file sink for appended
rows, and a changelog table for running aggregates.  Each job can run
continuously or, with ``until_caught_up=True``, process what has arrived and
stop (``availableNow``), which is how a scheduled run uses it.
"""
