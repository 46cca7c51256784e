"""Sentiment analytics on social posts, built on Spark DataFrames and Structured Streaming.

The package rebuilds two streaming jobs and their dashboard as Spark jobs:

* the filter job reads nested post records, narrows and validates them, scores
  their text sentence by sentence with a lexicon, and drops posts from authors
  whose running sentiment bias is persistently extreme (the author gate);
* the score job keeps per-author score totals and emits a snapshot of every
  author each minute;
* dashboard queries read what the two jobs produce.

Every operator is a ``DataFrame -> DataFrame`` function; the batch and the
streaming forms share the same column expressions.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
