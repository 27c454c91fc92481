"""Data sources and sinks: declared schemas, files, result tables, the outbox and SQL warehouses."""
