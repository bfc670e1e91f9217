"""Data sources and sinks: topics, export files, the data lake and relational databases."""
