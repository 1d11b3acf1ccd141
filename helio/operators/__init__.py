"""Warehouse operators: dimensions, cleaning, rollups, regressions and quality checks."""
