"""Readers and writers for Parquet, tab-separated graph files, reports and versioned tables."""
