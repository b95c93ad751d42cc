"""Stage 2: aggregate events by location and time."""
