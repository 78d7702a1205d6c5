"""DataFrame -> DataFrame operators, usable with ``df.transform``.

Each module covers one subject: ``access_log`` (parsing and cleaning log lines), ``traffic``
(totals over parsed lines), ``words`` (tokens and counts), ``people`` (JSON Lines records),
``roster`` (delimited student records), ``scores`` (score rows) and ``ordering`` (global
positions and ranked top-k).
"""
