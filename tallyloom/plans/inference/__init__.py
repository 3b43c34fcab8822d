"""Hypothesis tests and regressions."""
