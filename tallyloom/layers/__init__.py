"""Data layers that transform each survey from raw codes to shared categories.

raw -> standardised -> model-ready -> analysis-ready -> harmonised -> combined

Each step is a DataFrame transformation. ``load`` provides the resulting tables to reports.
"""
