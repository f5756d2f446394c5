"""Readers of the source tables: raw leg-file lines, registry lines, codes."""
