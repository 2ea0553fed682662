"""Staging and report layers, and table maintenance jobs."""
