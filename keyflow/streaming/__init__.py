"""Structured Streaming drivers: replaying stored tables, checkpointed runs, idempotent per-batch sinks."""
