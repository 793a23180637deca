"""Readers for stored tables, log lines and streams."""
