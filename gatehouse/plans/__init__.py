"""Cluster execution utilities: shared storage, lineage truncation and physical plan inspection."""
