"""Spark jobs that turn raw hospital and intensive-care records into analysis-ready tables."""
