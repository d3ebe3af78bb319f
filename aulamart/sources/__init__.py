"""Readers for the raw extracts and reference tables, and sinks to serving databases."""
