"""Readers and writers for input tables, incoming CSV files, published tables and model bundles."""
