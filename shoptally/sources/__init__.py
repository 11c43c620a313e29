"""Data sources and sinks: captured input tables, the record log, request archives and the table store."""
