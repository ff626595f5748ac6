"""Readers and writers for input tables, CSV files, raw deliveries, submissions and stored tables."""
