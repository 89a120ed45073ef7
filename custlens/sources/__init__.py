"""Readers for the input tables and dropped CSV files."""
