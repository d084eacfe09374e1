"""Readers for stored tables, broker feeds and streams."""
