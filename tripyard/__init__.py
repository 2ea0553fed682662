"""Taxi trip ingestion, warehousing, quality checks, reports and streaming aggregations on Spark."""
