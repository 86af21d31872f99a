"""Runnable jobs.

Every public job takes ``(spark, data_dir)`` -- the folder holding the input
Parquet tables -- plus keyword parameters with the defaults of the standard
daily run, and returns a DataFrame.  Jobs that write (stores, models) take a
``store_dir``; without one they use a fresh folder under the session's shared
checkpoint root.  Module-level ``*_SQL`` constants state, in plain SQL over
the same tables, what the matching job returns; the tests compare the two.
"""
