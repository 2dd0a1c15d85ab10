"""Jobs that run each pipeline step in isolation and show its input alongside its output.

Use these jobs to trace an unexpected value in an output table back to its source. They take a directory of raw
Parquet tables and run the same operators as the full pipelines.
"""
