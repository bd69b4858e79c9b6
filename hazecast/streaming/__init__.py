"""Structured Streaming jobs that keep warehouse tables up to date.

Readings can arrive days late or be revised, and none may be dropped, so no job uses a watermark. Every micro-batch is
applied with idempotent keyed writes. Together with Spark's offset log, this makes the tables independent of batch
boundaries, arrival order and restarts.
"""
