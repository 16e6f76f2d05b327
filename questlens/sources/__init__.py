"""Data sources and sinks: datasets, topics and stored tables."""
