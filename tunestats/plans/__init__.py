"""Composed plans: reports, loads, upkeep of stored tables, and ready-to-run jobs."""
