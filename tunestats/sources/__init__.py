"""Inputs and stored tables: landing files, the received log, Parquet tables."""
