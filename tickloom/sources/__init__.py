"""Data sources and storage: input tables, topics, the schema registry and result tables."""
