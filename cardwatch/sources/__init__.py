"""Readers for stored tables and raw feed files."""
