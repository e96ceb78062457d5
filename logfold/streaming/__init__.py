"""Incremental refresh of stored views and reports as new data arrives."""
