"""Jobs that ingest monthly files and lookup data into tables, a data lake or a database."""
