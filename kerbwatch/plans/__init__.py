"""Pipelines composed from the operators: shared data views and warehouse maintenance jobs."""
