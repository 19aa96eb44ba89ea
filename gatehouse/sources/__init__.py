"""Data sources and sinks: files, the catalog, SQL queries, local results and stored tables."""
