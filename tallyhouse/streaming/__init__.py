"""Structured Streaming jobs that reuse the batch operators.

Each job returns a writer with its checkpoint location set; the caller sets a trigger and starts it.
State is kept in the target table, and micro-batches are applied idempotently. Replays are therefore
no-ops, no watermark drops late rows, and batch jobs can read and repair the same tables.
"""
