"""Readers that turn raw files, log group exports and archived tables into typed records."""
