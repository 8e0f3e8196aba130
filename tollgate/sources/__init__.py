"""Readers of the landed tables, always with explicit schemas."""
