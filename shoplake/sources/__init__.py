"""Data sources: raw tables, CSV files, message topics, the data lake and seeded generators."""
