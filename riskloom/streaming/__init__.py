"""Streaming jobs. Each upserts its micro-batches into tables that are up to date after every batch.

Rows can arrive months late, so no watermark can be used to evict state. State is
therefore kept in tables on shared storage rather than on the executors.
"""
