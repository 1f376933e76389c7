"""Data-quality reports on the raw files, snapshots and click messages."""
