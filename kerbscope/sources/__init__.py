"""Readers and writers for raw CSV exports, input tables, saved outputs and incremental tables."""
