"""Declared schemas, table readers and idempotent writers."""
