"""Transformations that derive the analysis-ready tables from raw records, and the builds that save them."""
