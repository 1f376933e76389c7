"""Output sinks: file tables, relational databases and warehouse connectors."""
