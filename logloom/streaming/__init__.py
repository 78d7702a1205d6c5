"""Structured Streaming versions of the cleaning, traffic and word-count jobs.

Each ``start_*`` function starts a streaming query over a folder that new files keep landing
in and returns the ``StreamingQuery``. Progress lives in a checkpoint folder, so a stopped
query restarts where it left off: a file is never counted twice or skipped. Each ``read_*``
function returns the current content of a query's output.
"""
