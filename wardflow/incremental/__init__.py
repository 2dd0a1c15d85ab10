"""Incremental updates of persisted tables, recomputing only the data affected by each batch.

Batches may arrive out of order. Merges are idempotent, so an interrupted merge can be recovered by
rerunning it.
"""
