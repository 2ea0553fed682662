"""Data sources and sinks: files, paginated APIs, message topics and databases."""
