"""Descriptive reports on stays, vital signs, features, diagnoses and drugs."""
