"""Idempotent jobs that read inputs, apply operators and update the warehouse."""
