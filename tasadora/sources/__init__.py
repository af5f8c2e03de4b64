"""Readers for the stored tables and for raw history files."""
