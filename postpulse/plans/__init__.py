"""Runnable queries: each takes a session and the folder holding the input tables
and returns a DataFrame. Jobs with side outputs write them under the shared work
folder (``spark.checkpoint.dir``)."""
