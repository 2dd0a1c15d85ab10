"""Baseline models trained and scored with Spark on the pipeline's output tables."""
