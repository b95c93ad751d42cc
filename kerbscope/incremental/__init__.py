"""Incremental ingestion of deliveries into saved tables without reprocessing history."""
