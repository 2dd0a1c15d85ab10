"""Structured Streaming jobs that incrementally update saved tables from streams of raw rows.

Clinical events can arrive weeks late and must still be processed, so no job uses a watermark. Small running
aggregates are held in Spark's state store; results that depend on long histories are updated per micro-batch
in the `wardflow.incremental` tables. Results are independent of batch boundaries, arrival order and
restarts.
"""
