"""Streams that keep warehouse tables up to date between nightly loads.

Rows may arrive weeks late and out of order, so no watermark can safely evict state. Spark's state
store therefore holds only state that scales with sites and days. State that scales with orders or
stock moves is kept in partitioned tables, and a micro-batch rewrites only the affected partitions.
"""
