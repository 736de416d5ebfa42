"""Structured Streaming jobs over export files as they land.

Sources are file streams (``readStream``) over landing folders of raw
exports.  Results are kept in catalog tables written from ``foreachBatch``:
every micro-batch is one part of the table, and a batch that Spark runs again
after a failure replaces its own part, so results are exactly once.  A batch
writes only what it brings; readers add the parts up.  Each job runs with a
checkpoint folder that keeps its progress between runs; ``until_idle`` runs
process what has landed and stop (``availableNow``), otherwise the job keeps
running on a fixed trigger.
"""
