"""Stage 5: patrol routes through the top hotspots, their coverage, and observed patrol activity."""
