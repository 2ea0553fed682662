"""Batch jobs, grouped by data platform stage."""
