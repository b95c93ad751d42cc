"""Structured Streaming jobs over records that arrive as Parquet files.

Tickets are resent and can arrive weeks late, so no job sets a watermark: late data is never dropped,
and state is stored in RocksDB. Each job keeps its tables and checkpoint in one directory, and resumes
from it after a restart without losing or duplicating rows. Keep that directory intact: table layers
are numbered by the batch IDs tracked in the checkpoint.
"""
