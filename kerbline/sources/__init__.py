"""Readers and writers for CSV files in a bucket, input folders and stored tables."""
