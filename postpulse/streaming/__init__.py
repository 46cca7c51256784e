"""Structured Streaming forms of the filter and score jobs.

Stateful operators keep per-author state in the checkpoint with no timeout and
no watermark (the gate's state never expires). Sinks are ``foreachBatch``
writers that overwrite one folder per batch id, so a batch replayed after a
failure or restart replaces its own output: exactly-once results on files.
"""
