"""End-to-end jobs.

Each ``*_jobs`` module holds the jobs of one subject. A job takes the Spark session and the
folder holding the input tables (``<folder>/<table>.parquet``), plus its parameters, and
returns a DataFrame; jobs that write files put them in a fresh folder under the shared work
folder and return what they wrote, read back. Where a job's result can be stated in SQL, the
module carries that SQL (DuckDB dialect, over views named like the tables) as a constant next
to it.
"""
