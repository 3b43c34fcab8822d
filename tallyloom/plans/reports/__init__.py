"""Descriptive reports and dashboard datasets."""
