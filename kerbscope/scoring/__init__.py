"""Stage 4: rank hotspots by estimated congestion impact."""
