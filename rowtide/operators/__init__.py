"""Batch transformations and table maintenance."""
