"""Enforcement dashboard tables: headline metrics, leaderboards, scenarios and map layers."""
