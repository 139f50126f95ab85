"""Readers for the raw exports, with declared schemas, and layer writers."""
