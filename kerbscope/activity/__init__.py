"""Event-level drill-down for hotspots. Events are joined to hotspots on their grid cell."""
