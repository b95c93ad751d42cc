"""Stage 1: clean raw multi-label records into parking events and report on rejected records."""
