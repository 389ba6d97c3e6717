"""Structured Streaming jobs that keep warehouse tables up to date.

Spark may replay a micro-batch after a restart, so every sink here is idempotent. Where data can arrive arbitrarily
late, no watermark can evict entries from Spark's state store. Those jobs keep their state in a partitioned table
instead, and each micro-batch reads only the days it affects.
"""
