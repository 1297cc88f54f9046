"""Atomic sinks: readers see either all of a run's output or none of it.

Files are never overwritten. Each run writes to a new folder and publishes it by creating a
small manifest. A run deletes only the unpublished folders that it created.
"""
