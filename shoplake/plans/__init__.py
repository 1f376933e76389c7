"""End-to-end batch jobs: ingestion, fact loads, backfills, repairs and seeding."""
