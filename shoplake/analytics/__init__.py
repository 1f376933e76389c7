"""Sales, traffic and navigation reports."""
