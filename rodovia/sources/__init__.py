"""Delimited-file scans and validation, lake layers and named tables."""
