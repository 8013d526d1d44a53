"""Operators over listens: activity counts and windows, dimensions, data quality, sketches."""
