"""Data quality checks for sources and views: profiling, reconciliation, sizing and late-data loss."""
