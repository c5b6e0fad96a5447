"""Runnable jobs: each takes a session and the folder holding the tables, returns a DataFrame.

Every job reads the tables (``reviews``, ``review_feed``, ``lookup_requests``,
``neighbor_index``, ``model_vectors``, ``train_checkpoints``) from
``<root>/<name>.parquet`` and runs over them whole.  Where a job's result can
be stated in SQL, the SQL sits beside it as a constant named for what it
computes; the tests run it on DuckDB over the same tables and compare.
"""
