"""Pipelines: in memory for a single query, or as five persisted stages for a full run."""
