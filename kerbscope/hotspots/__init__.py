"""Stage 3: cluster neighbouring grid cells into hotspots and evaluate cluster quality."""
