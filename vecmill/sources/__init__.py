"""Data sources and sinks: stored tables, dead-letter files, export files and relational databases."""
