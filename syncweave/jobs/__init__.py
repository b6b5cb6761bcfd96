"""Runnable jobs.  Each takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) plus keyword parameters, and returns its result
as a DataFrame."""
