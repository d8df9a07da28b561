"""Data sources and sinks: directories, the warehouse, HTTP APIs and relational databases."""
